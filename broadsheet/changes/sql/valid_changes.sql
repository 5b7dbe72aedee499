SELECT DISTINCT * FROM holding_feed
WHERE client_id IS NOT NULL AND stock_code IS NOT NULL AND operate_type IN ('1', '2', '3')
