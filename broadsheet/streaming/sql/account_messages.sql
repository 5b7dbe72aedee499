-- uses: valid_changes
SELECT change_id, fund_account, client_id, branch_no AS client_org_id, client_name, stock_code AS product_code,
       (SELECT min(stock_name) FROM stock s WHERE s.stock_code = c.stock_code) AS product_name,
       operate_type, quantity, changed_at
FROM valid_changes c JOIN client_account USING (client_id) LEFT JOIN client_info USING (client_id)
