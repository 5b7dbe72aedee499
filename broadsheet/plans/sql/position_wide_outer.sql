SELECT c.client_id, a.fund_account, a.branch_no AS client_org_id, a.open_date,
       i.client_name, i.phonecode AS client_telephone, i.email AS client_email,
       o.organization_name AS client_org_name, o.organization_id AS main_serv_org_id,
       o.organization_name AS main_serv_org_name, v.main_servuserid AS main_serv_id,
       u.login_id AS main_serv_hrid, u.user_name AS main_serv_name, u.phonecode AS main_serv_telephone,
       t.valid_client AS is_available, h.stock_code AS product_code, s.stock_name AS product_name,
       i.client_id IS NOT NULL AND o.organization_id IS NOT NULL AND u.user_id IS NOT NULL
           AND t.client_id IS NOT NULL AND s.stock_code IS NOT NULL AS complete
FROM counter_client c
LEFT JOIN client_account a ON a.client_id = c.client_id
LEFT JOIN client_info i ON i.client_id = c.client_id
LEFT JOIN org_unit o ON o.organization_id = a.branch_no
LEFT JOIN client_advisor v ON v.client_id = c.client_id
LEFT JOIN staff u ON u.user_id = v.main_servuserid
LEFT JOIN client_status t ON t.client_id = c.client_id
LEFT JOIN holding h ON h.client_id = c.client_id
LEFT JOIN stock s ON s.stock_code = h.stock_code
