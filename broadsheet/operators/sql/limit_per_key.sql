SELECT client_id,
       (row_number() OVER (PARTITION BY client_id ORDER BY market_value DESC NULLS LAST, stock_code NULLS LAST,
                           booked_at NULLS LAST, quantity NULLS LAST))::INT AS place,
       stock_code, quantity, market_value, booked_at
FROM holding QUALIFY place <= 3
