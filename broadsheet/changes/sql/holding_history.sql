-- uses: position_events
WITH ended AS (
    SELECT *, lead(changed_at) OVER (
        PARTITION BY client_id, stock_code ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
    FROM position_events
)
SELECT client_id, stock_code,
       row_number() OVER (PARTITION BY client_id, stock_code ORDER BY changed_at NULLS FIRST, change_id) AS version_no,
       quantity, changed_at AS valid_from, valid_to
FROM ended WHERE operate_type <> '3'
