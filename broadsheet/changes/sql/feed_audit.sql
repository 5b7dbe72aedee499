-- uses: position_events
WITH states AS (
    SELECT change_id, lag(operate_type <> '3', 1, false) OVER (
        PARTITION BY client_id, stock_code ORDER BY changed_at NULLS FIRST, change_id) AS was_open
    FROM position_events
), messages AS (
    SELECT change_id, operate_type, sent_at, count(*) AS deliveries,
           changed_at::DATE + IF(changed_at::TIME < TIME '04:12:00', 0, 1) + TIME '04:12:00' AS next_run_at
    FROM holding_feed GROUP BY ALL
)
SELECT change_id, deliveries, next_run_at <= sent_at AS missed_run,
       CASE WHEN was_open IS NULL THEN 'invalid'
            WHEN operate_type = '1' AND was_open THEN 'already_open'
            WHEN operate_type <> '1' AND NOT was_open THEN 'not_open'
            ELSE 'ok' END AS verdict
FROM messages LEFT JOIN states USING (change_id)
