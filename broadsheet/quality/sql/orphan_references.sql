WITH links(link, value, known) AS (
    SELECT 'client_account.client_id', client_id::VARCHAR,
           client_id IN (SELECT client_id FROM counter_client) FROM client_account
    UNION ALL
    SELECT 'client_info.client_id', client_id::VARCHAR,
           client_id IN (SELECT client_id FROM counter_client) FROM client_info
    UNION ALL
    SELECT 'client_advisor.client_id', client_id::VARCHAR,
           client_id IN (SELECT client_id FROM counter_client) FROM client_advisor
    UNION ALL
    SELECT 'client_status.client_id', client_id::VARCHAR,
           client_id IN (SELECT client_id FROM counter_client) FROM client_status
    UNION ALL
    SELECT 'holding.client_id', client_id::VARCHAR,
           client_id IN (SELECT client_id FROM counter_client) FROM holding
    UNION ALL
    SELECT 'service_rel.client_id', client_id::VARCHAR,
           client_id IN (SELECT client_id FROM counter_client) FROM service_rel
    UNION ALL
    SELECT 'client_account.branch_no', branch_no::VARCHAR,
           branch_no IN (SELECT organization_id FROM org_unit) FROM client_account
    UNION ALL
    SELECT 'client_advisor.main_servuserid', main_servuserid::VARCHAR,
           main_servuserid IN (SELECT user_id FROM staff) FROM client_advisor
    UNION ALL
    SELECT 'service_rel.user_id', user_id::VARCHAR,
           user_id IN (SELECT user_id FROM staff) FROM service_rel
    UNION ALL
    SELECT 'holding.stock_code', stock_code::VARCHAR,
           stock_code IN (SELECT stock_code FROM stock) FROM holding
)
SELECT link, count(links.link) AS row_count, count(links.link) - count(value) AS null_rows,
       count(value) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT value) FILTER (known IS NOT TRUE) AS orphan_keys
FROM links
RIGHT JOIN unnest(['client_account.client_id', 'client_info.client_id', 'client_advisor.client_id',
                   'client_status.client_id', 'holding.client_id', 'service_rel.client_id',
                   'client_account.branch_no', 'client_advisor.main_servuserid', 'service_rel.user_id',
                   'holding.stock_code']) names(link) USING (link)
GROUP BY link
