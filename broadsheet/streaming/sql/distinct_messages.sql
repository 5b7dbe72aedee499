SELECT DISTINCT change_id, client_id, stock_code, operate_type FROM holding_feed
