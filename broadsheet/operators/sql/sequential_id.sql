SELECT *, (row_id + 999) // 1000 AS batch_sub_id, batch_sub_id % 8 + 1 AS batch_id
FROM (
    SELECT row_number() OVER (ORDER BY client_id NULLS FIRST, stock_code NULLS FIRST, booked_at NULLS FIRST,
                              quantity NULLS FIRST, market_value NULLS FIRST) AS row_id, *
    FROM holding
)
