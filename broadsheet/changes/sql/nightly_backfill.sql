-- uses: position_events
WITH runs AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2025-06-01 04:12:00', TIMESTAMP '2025-07-01 04:12:00', INTERVAL 1 DAY)) AS run_at
), known AS (
    SELECT * FROM runs JOIN position_events ON coalesce(sent_at, TIMESTAMP '-infinity') < run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_at, client_id, stock_code ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT run_at::DATE AS run_date, stock_code, count(*) AS holders, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM known WHERE operate_type <> '3' GROUP BY run_at, stock_code
