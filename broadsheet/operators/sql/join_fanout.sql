SELECT client_id, fund_account, stock_code AS product_code FROM client_account JOIN holding USING (client_id)
