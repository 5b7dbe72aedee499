WITH whole_rows(table_name, key, copies) AS (
    SELECT 'counter_client', client_id::VARCHAR, count(*) FROM counter_client t GROUP BY t, 2
    UNION ALL SELECT 'client_account', fund_account::VARCHAR, count(*) FROM client_account t GROUP BY t, 2
    UNION ALL SELECT 'client_info', client_id::VARCHAR, count(*) FROM client_info t GROUP BY t, 2
    UNION ALL SELECT 'org_unit', organization_id::VARCHAR, count(*) FROM org_unit t GROUP BY t, 2
    UNION ALL SELECT 'client_advisor', client_id::VARCHAR, count(*) FROM client_advisor t GROUP BY t, 2
    UNION ALL SELECT 'staff', user_id::VARCHAR, count(*) FROM staff t GROUP BY t, 2
    UNION ALL SELECT 'client_status', client_id::VARCHAR, count(*) FROM client_status t GROUP BY t, 2
    UNION ALL SELECT 'holding', client_id || ' ' || stock_code, count(*) FROM holding t GROUP BY t, 2
    UNION ALL SELECT 'stock', stock_code::VARCHAR, count(*) FROM stock t GROUP BY t, 2
    UNION ALL SELECT 'service_rel', client_id || ' ' || user_id, count(*) FROM service_rel t GROUP BY t, 2
), keys AS (
    SELECT table_name, key, sum(copies) AS key_rows, count(*) AS different FROM whole_rows GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(key_rows), 0)::BIGINT AS row_count,
       coalesce(sum(key_rows) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) AS distinct_keys, count(key) FILTER (key_rows > 1) AS repeated_keys,
       max(IF(key IS NULL, 0, key_rows))::BIGINT AS max_rows_per_key,
       coalesce(sum(key_rows - different), 0)::BIGINT AS surplus_copies
FROM keys
RIGHT JOIN unnest(['counter_client', 'client_account', 'client_info', 'org_unit', 'client_advisor', 'staff',
                   'client_status', 'holding', 'stock', 'service_rel']) names(table_name) USING (table_name)
GROUP BY table_name
