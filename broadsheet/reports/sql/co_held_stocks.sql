WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders
    FROM (SELECT DISTINCT client_id, stock_code FROM holding
          WHERE client_id IS NOT NULL AND stock_code IN (SELECT stock_code FROM stock))
), pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, a.holders, b.holders AS other_holders, count(*) AS shared_clients
    FROM held a JOIN held b ON a.client_id = b.client_id AND a.stock_code <> b.stock_code GROUP BY ALL
)
SELECT stock_code, (row_number() OVER (PARTITION BY stock_code ORDER BY shared_clients DESC, other_code))::INT AS place,
       other_code, shared_clients, shared_clients / holders AS confidence,
       confidence * (SELECT count(DISTINCT client_id) FROM held) / other_holders AS lift
FROM pairs QUALIFY place <= 10
