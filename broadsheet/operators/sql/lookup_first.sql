WITH oldest AS (
    SELECT * FROM client_account
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY open_date NULLS LAST, fund_account) = 1
)
SELECT client_id, stock_code, fund_account, branch_no, open_date FROM holding LEFT JOIN oldest USING (client_id)
