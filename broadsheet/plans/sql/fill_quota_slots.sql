-- uses: judged_quotas
WITH latest AS (
    SELECT * FROM judged_quotas WHERE fact_name <> '' AND quota IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, fact_name ORDER BY recorded_at DESC NULLS LAST, quota DESC) = 1
), lists AS (
    SELECT client_id, list(fact_name ORDER BY fact_name) AS names, list(quota ORDER BY fact_name) AS quotas
    FROM latest GROUP BY client_id
)
SELECT client_id,
       quotas[1] AS quota_1, quotas[2] AS quota_2, quotas[3] AS quota_3,
       quotas[4] AS quota_4, quotas[5] AS quota_5, quotas[6] AS quota_6,
       quotas[7] AS quota_7, quotas[8] AS quota_8, quotas[9] AS quota_9,
       quotas[10] AS quota_10,
       names[1] AS quota_name_1, names[2] AS quota_name_2, names[3] AS quota_name_3,
       names[4] AS quota_name_4, names[5] AS quota_name_5, names[6] AS quota_name_6,
       names[7] AS quota_name_7, names[8] AS quota_name_8, names[9] AS quota_name_9,
       names[10] AS quota_name_10,
       greatest(len(names) - 10, 0) AS unplaced
FROM counter_client LEFT JOIN lists USING (client_id)
