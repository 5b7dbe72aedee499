-- uses: valid_changes
SELECT client_id, stock_code, operate_type <> '3' AS is_open, IF(is_open, quantity, NULL) AS quantity,
       change_id, changed_at, count(*) OVER (PARTITION BY client_id, stock_code) AS changes
FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY client_id, stock_code ORDER BY changed_at DESC, change_id DESC) = 1
