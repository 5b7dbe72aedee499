-- uses: valid_changes
WITH dated AS (
    SELECT *, changed_at::DATE + IF(changed_at::TIME < TIME '04:12:00', 0, 1) + TIME '04:12:00' AS run_at
    FROM valid_changes
)
SELECT run_at, stock_code, count(*) FILTER (operate_type = '1') AS opened,
       count(*) FILTER (operate_type = '2') AS changed, count(*) FILTER (operate_type = '3') AS closed,
       count(*) FILTER (sent_at >= run_at) AS late
FROM dated GROUP BY run_at, stock_code
