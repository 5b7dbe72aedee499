SELECT client_id, (SELECT count(*) FROM client_account a WHERE a.client_id = c.client_id) AS accounts,
       count(h.client_id) AS lots, count(DISTINCT stock_code) AS stocks,
       coalesce(sum(market_value) FILTER (market_value > 0), 0)::DECIMAL(29, 2) AS market_value
FROM counter_client c LEFT JOIN holding h USING (client_id)
GROUP BY client_id
