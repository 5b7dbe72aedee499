SELECT client_id, stock_code, sum(quantity)::BIGINT AS quantity
FROM holding WHERE client_id IS NOT NULL AND stock_code IS NOT NULL
GROUP BY client_id, stock_code
