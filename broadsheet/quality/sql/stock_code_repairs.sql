WITH unlisted AS (
    SELECT stock_code, upper(trim(stock_code, ' ')) AS tidy, count(*) AS lots,
           sum(market_value)::DECIMAL(29, 2) AS market_value
    FROM holding ANTI JOIN stock USING (stock_code)
    WHERE stock_code IS NOT NULL GROUP BY stock_code
)
SELECT stock_code,
       (SELECT min(s.stock_code) FROM stock s
        WHERE tidy <> '' AND s.stock_code = IF(length(tidy) < 6, lpad(tidy, 6, '0'), tidy)) AS listed_code,
       lots, market_value
FROM unlisted
