WITH numbered AS (
    SELECT client_id, stock_code,
           row_number() OVER (PARTITION BY client_id ORDER BY booked_at NULLS LAST, stock_code) AS entry_no
    FROM holding WHERE stock_code <> ''
)
SELECT client_id, (entry_no + 99) // 100 AS page_no, count(*)::INT AS entries,
       '|' || string_agg(stock_code, '|' ORDER BY entry_no) || '|' AS code_str
FROM numbered GROUP BY client_id, page_no
