SELECT fund_account, client_id, branch_no, open_date FROM client_account
