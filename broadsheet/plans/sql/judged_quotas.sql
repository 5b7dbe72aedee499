WITH texts AS (
    SELECT *, nullif(trim(fact_value, ' '), '') AS text, regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number
    FROM client_fact WHERE fact_kind = 'quota'
), numbers AS (
    SELECT *, IF(is_number, TRY_CAST(text AS DECIMAL(38, 2)), NULL) AS number,
           CASE WHEN length(fact_name) > 30 THEN 'name_too_wide'
                WHEN NOT is_number THEN 'not_a_number'
                WHEN is_number AND (number IS NULL OR abs(number) >= 100000000000000000) THEN 'overflow'
                ELSE 'ok' END AS verdict
    FROM texts
)
SELECT client_id, fact_name, fact_value, recorded_at, IF(verdict = 'ok', number, NULL)::DECIMAL(19, 2) AS quota, verdict
FROM numbers
