-- uses: advisor_succession
WITH unserved AS (
    SELECT client_id,
           (SELECT first(user_id ORDER BY begin_date NULLS LAST, user_id) FROM service_rel r JOIN staff USING (user_id)
            WHERE r.client_id = c.client_id AND user_relatype = '2' AND rec_status = '1') AS senior
    FROM counter_client c
    WHERE NOT EXISTS (FROM advisor_succession s WHERE s.client_id = c.client_id AND outcome = 'found')
), turns AS (
    SELECT user_id, row_number() OVER (ORDER BY count(DISTINCT client_id), user_id) - 1 AS turn
    FROM staff LEFT JOIN advisor_succession ON serving_user_id = user_id
    WHERE rec_status = '1' GROUP BY user_id
), waiting AS (
    SELECT client_id, (row_number() OVER (ORDER BY client_id) - 1) % (SELECT max(turn) + 1 FROM turns) AS turn
    FROM unserved WHERE senior IS NULL
)
SELECT client_id, user_id, 'rota' AS basis FROM waiting LEFT JOIN turns USING (turn)
UNION ALL
SELECT client_id, senior, 'team' FROM unserved WHERE senior IS NOT NULL
