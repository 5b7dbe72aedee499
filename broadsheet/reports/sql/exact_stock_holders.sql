SELECT stock_code, count(*) AS lots, count(DISTINCT client_id) AS holders,
       coalesce(list(market_value ORDER BY market_value) FILTER (market_value IS NOT NULL), []) AS sorted_values
FROM holding WHERE stock_code IS NOT NULL
GROUP BY stock_code
