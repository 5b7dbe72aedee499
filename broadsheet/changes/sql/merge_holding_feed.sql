-- uses: position_events
SELECT client_id, stock_code, quantity, change_id, changed_at
FROM position_events
QUALIFY row_number() OVER (PARTITION BY client_id, stock_code ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND operate_type <> '3'
