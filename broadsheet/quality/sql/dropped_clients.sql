WITH stages AS (
    SELECT client_id, CASE
        WHEN NOT EXISTS (FROM client_account t WHERE t.client_id = c.client_id) THEN 1
        WHEN NOT EXISTS (FROM client_info t WHERE t.client_id = c.client_id) THEN 2
        WHEN NOT EXISTS (FROM client_account t JOIN org_unit ON organization_id = branch_no
                         WHERE t.client_id = c.client_id) THEN 3
        WHEN NOT EXISTS (FROM client_advisor t WHERE t.client_id = c.client_id) THEN 4
        WHEN NOT EXISTS (FROM client_advisor t JOIN staff ON user_id = main_servuserid
                         WHERE t.client_id = c.client_id) THEN 5
        WHEN NOT EXISTS (FROM client_status t WHERE t.client_id = c.client_id) THEN 6
        WHEN NOT EXISTS (FROM holding t WHERE t.client_id = c.client_id) THEN 7
        WHEN NOT EXISTS (FROM holding t JOIN stock USING (stock_code) WHERE t.client_id = c.client_id) THEN 8
    END AS stage_no
    FROM counter_client c
)
SELECT client_id, stage_no,
       ['no_account', 'no_info', 'unknown_branch', 'no_advisor', 'unknown_advisor', 'no_status', 'no_holding',
        'unknown_stock'][stage_no] AS reason
FROM stages WHERE stage_no IS NOT NULL
