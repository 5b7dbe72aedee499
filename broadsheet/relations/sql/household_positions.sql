-- uses: client_households
SELECT household_id, stock_code, count(DISTINCT client_id) AS holders, count(*) AS lots,
       sum(quantity)::BIGINT AS quantity, sum(market_value)::DECIMAL(29, 2) AS market_value
FROM client_households JOIN holding USING (client_id)
WHERE members > 1 AND stock_code IS NOT NULL
GROUP BY household_id, stock_code
