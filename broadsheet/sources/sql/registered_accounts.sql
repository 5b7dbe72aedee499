SELECT client_id, fund_account, branch_no AS client_org_id, open_date
FROM counter_client JOIN client_account USING (client_id)
