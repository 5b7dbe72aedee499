-- uses: registered_accounts
SELECT a.*, client_name FROM registered_accounts a JOIN client_info USING (client_id)
