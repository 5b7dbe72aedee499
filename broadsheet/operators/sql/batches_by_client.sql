WITH ranges AS (
    SELECT client_id, count(*) AS row_count, (sum(count(*)) OVER (ORDER BY client_id NULLS FIRST))::BIGINT AS last_id
    FROM holding GROUP BY client_id
)
SELECT client_id, row_count, last_id - row_count + 1 AS first_id, last_id,
       (first_id + 9999) // 10000 AS batch_sub_id, batch_sub_id % 8 + 1 AS batch_id
FROM ranges
