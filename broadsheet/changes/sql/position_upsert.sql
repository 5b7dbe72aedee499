-- uses: position_wide, position_delta
WITH documents AS (
    SELECT fund_account, product_code, operate_type AS operation, operate_type IS NOT DISTINCT FROM '1' AS is_new
    FROM (SELECT DISTINCT fund_account, product_code FROM position_wide)
    FULL JOIN position_delta USING (fund_account, product_code)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY is_new, fund_account, product_code) AS elasticsearch_id FROM documents
)
SELECT fund_account, product_code, elasticsearch_id, (elasticsearch_id + 9999) // 10000 AS batch_sub_id,
       batch_sub_id % 8 + 1 AS batch_id, coalesce(operation, '1') AS operate_type,
       IF(is_new, TIMESTAMP '2025-07-01 04:12:00', TIMESTAMP '2025-06-01 04:12:00') AS create_time,
       IF(operation IS NULL, TIMESTAMP '2025-06-01 04:12:00', TIMESTAMP '2025-07-01 04:12:00') AS update_time
FROM numbered
