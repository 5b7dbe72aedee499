WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY client_id) AS codes
    FROM (SELECT DISTINCT client_id, stock_code FROM holding WHERE client_id IS NOT NULL AND stock_code IS NOT NULL)
    QUALIFY codes >= 8
)
SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS shared_codes,
       count(*) / (a.codes + b.codes - count(*)) AS similarity
FROM held a JOIN held b ON a.stock_code = b.stock_code AND a.client_id < b.client_id
GROUP BY a.client_id, b.client_id, a.codes, b.codes
HAVING 5 * count(*) >= 4 * (a.codes + b.codes - count(*))
