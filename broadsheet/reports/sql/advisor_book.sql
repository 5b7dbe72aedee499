-- uses: position_wide
WITH books AS (
    SELECT main_serv_id, count(*) AS export_rows, count(DISTINCT client_id) AS clients,
           count(DISTINCT client_id) FILTER (is_available = '1') AS valid_clients,
           count(DISTINCT fund_account) AS accounts, count(DISTINCT product_code) AS stocks
    FROM position_wide GROUP BY main_serv_id
), worth AS (
    SELECT main_serv_id, sum(market_value)::DECIMAL(29, 2) AS market_value
    FROM (SELECT DISTINCT main_serv_id, client_id FROM position_wide) JOIN holding USING (client_id)
    WHERE stock_code IN (SELECT stock_code FROM stock) GROUP BY main_serv_id
)
SELECT * FROM books JOIN worth USING (main_serv_id)
