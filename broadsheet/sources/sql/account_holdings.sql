SELECT fund_account, client_id, count(*) AS holding_rows, count(DISTINCT stock_code) AS stocks,
       sum(market_value)::DECIMAL(29, 2) AS market_value
FROM client_account JOIN holding USING (client_id)
GROUP BY fund_account, client_id
