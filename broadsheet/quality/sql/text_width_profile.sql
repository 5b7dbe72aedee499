WITH texts(column_name, text) AS (
    SELECT 'client_info.client_name', client_name FROM client_info
    UNION ALL SELECT 'client_info.phonecode', phonecode FROM client_info
    UNION ALL SELECT 'client_info.email', email FROM client_info
    UNION ALL SELECT 'staff.login_id', login_id FROM staff
    UNION ALL SELECT 'staff.user_name', user_name FROM staff
    UNION ALL SELECT 'staff.phonecode', phonecode FROM staff
    UNION ALL SELECT 'org_unit.organization_name', organization_name FROM org_unit
    UNION ALL SELECT 'client_status.valid_client', valid_client FROM client_status
    UNION ALL SELECT 'holding.stock_code', stock_code FROM holding
    UNION ALL SELECT 'stock.stock_name', stock_name FROM stock
    UNION ALL SELECT 'client_fact.fact_name', fact_name FROM client_fact
    UNION ALL SELECT 'client_fact.fact_value', fact_value FROM client_fact
)
SELECT column_name, count(texts.column_name) - count(text) AS null_rows, count(*) FILTER (text = '') AS empty_rows,
       max(length(text))::INT AS max_chars, max(strlen(text))::INT AS max_bytes,
       count(*) FILTER (length(text) > 30) AS over_chars, count(*) FILTER (strlen(text) > 30) AS over_bytes
FROM texts
RIGHT JOIN unnest(['client_info.client_name', 'client_info.phonecode', 'client_info.email', 'staff.login_id',
                   'staff.user_name', 'staff.phonecode', 'org_unit.organization_name', 'client_status.valid_client',
                   'holding.stock_code', 'stock.stock_name', 'client_fact.fact_name', 'client_fact.fact_value'])
                   names(column_name) USING (column_name)
GROUP BY column_name
