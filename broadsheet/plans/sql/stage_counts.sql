WITH s1 AS (SELECT client_id, branch_no FROM counter_client JOIN client_account USING (client_id)),
s2 AS (SELECT s1.* FROM s1 JOIN client_info USING (client_id)),
s3 AS (SELECT client_id FROM s2 JOIN org_unit ON organization_id = branch_no),
s4 AS (SELECT client_id, main_servuserid FROM s3 JOIN client_advisor USING (client_id)),
s5 AS (SELECT client_id FROM s4 JOIN staff ON user_id = main_servuserid),
s6 AS (SELECT client_id FROM s5 JOIN client_status USING (client_id)),
s7 AS (SELECT client_id, stock_code FROM s6 JOIN holding USING (client_id)),
s8 AS (SELECT client_id FROM s7 JOIN stock USING (stock_code))
SELECT 1 AS stage_no, 'client_account' AS joined_table, count(*) AS row_count,
       count(DISTINCT client_id) AS client_count, 1 AS attempt FROM s1
UNION ALL SELECT 2, 'client_info', count(*), count(DISTINCT client_id), 1 FROM s2
UNION ALL SELECT 3, 'org_unit', count(*), count(DISTINCT client_id), 1 FROM s3
UNION ALL SELECT 4, 'client_advisor', count(*), count(DISTINCT client_id), 1 FROM s4
UNION ALL SELECT 5, 'staff', count(*), count(DISTINCT client_id), 1 FROM s5
UNION ALL SELECT 6, 'client_status', count(*), count(DISTINCT client_id), 2 FROM s6
UNION ALL SELECT 7, 'holding', count(*), count(DISTINCT client_id), 2 FROM s7
UNION ALL SELECT 8, 'stock', count(*), count(DISTINCT client_id), 2 FROM s8
