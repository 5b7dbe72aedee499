SELECT client_id, fund_account, branch_no AS client_org_id, open_date, branch_no AS main_serv_org_id
FROM client_account
