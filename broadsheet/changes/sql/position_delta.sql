-- uses: opening_positions, merge_holding_feed
WITH accounts AS (
    SELECT DISTINCT client_id, fund_account
    FROM counter_client
    JOIN client_account USING (client_id)
    JOIN client_info USING (client_id)
    JOIN client_advisor USING (client_id)
    JOIN client_status USING (client_id)
    JOIN org_unit ON organization_id = branch_no
    JOIN staff ON user_id = main_servuserid
), differences AS (
    SELECT coalesce(o.client_id, n.client_id) AS client_id, coalesce(o.stock_code, n.stock_code) AS product_code,
           CASE WHEN o.client_id IS NULL THEN '1'
                WHEN n.client_id IS NULL THEN '3'
                WHEN o.quantity IS DISTINCT FROM n.quantity THEN '2' END AS operate_type,
           o.quantity AS old_quantity, n.quantity AS new_quantity
    FROM opening_positions o
    FULL JOIN merge_holding_feed n ON n.client_id = o.client_id AND n.stock_code = o.stock_code
)
SELECT fund_account, product_code, client_id, operate_type, old_quantity, new_quantity
FROM differences JOIN accounts USING (client_id)
WHERE operate_type IS NOT NULL AND product_code IN (SELECT stock_code FROM stock)
