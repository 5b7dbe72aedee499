-- uses: position_wide
SELECT batch_sub_id, batch_sub_id % 8 + 1 AS batch_id, min(id) AS first_id, max(id) AS last_id,
       count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (SELECT row_number() OVER () AS id, (id + 9999) // 10000 AS batch_sub_id FROM position_wide)
GROUP BY batch_sub_id
