-- uses: positions_with_teams
SELECT client_id, IF(bad_column IS NULL, 'published', 'quarantined') AS status, count(*) AS row_count,
       widest_bytes, bad_column
FROM (
    SELECT client_id,
           greatest(strlen(user_id_str), strlen(login_id_str), strlen(user_name_str))::INT AS widest_bytes,
           CASE WHEN strlen(user_id_str) > 1000 THEN 'user_id_str'
                WHEN strlen(login_id_str) > 1000 THEN 'login_id_str'
                WHEN strlen(user_name_str) > 1000 THEN 'user_name_str' END AS bad_column
    FROM positions_with_teams
)
GROUP BY client_id, widest_bytes, bad_column
