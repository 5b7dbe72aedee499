WITH keys(column_name, key_value) AS (
    SELECT 'holding.client_id', client_id::VARCHAR FROM holding
    UNION ALL SELECT 'holding.stock_code', stock_code FROM holding
    UNION ALL SELECT 'client_account.branch_no', branch_no::VARCHAR FROM client_account
    UNION ALL SELECT 'client_advisor.main_servuserid', main_servuserid::VARCHAR FROM client_advisor
)
SELECT column_name, key_value, count(*) AS row_count FROM keys WHERE key_value IS NOT NULL GROUP BY ALL
