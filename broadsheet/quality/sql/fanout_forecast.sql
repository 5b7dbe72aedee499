-- uses: position_wide
WITH exported AS (
    SELECT client_id, count(DISTINCT fund_account) AS accounts, count(*) AS export_rows
    FROM position_wide GROUP BY client_id
), advised AS (
    SELECT client_id, count(*) AS advisors
    FROM client_advisor JOIN staff ON user_id = main_servuserid GROUP BY client_id
), held AS (
    SELECT client_id, count(*) AS holdings FROM holding JOIN stock USING (stock_code) GROUP BY client_id
)
SELECT client_id, accounts, advisors, holdings, export_rows, export_rows / sum(export_rows) OVER () AS share
FROM exported JOIN advised USING (client_id) JOIN held USING (client_id)
