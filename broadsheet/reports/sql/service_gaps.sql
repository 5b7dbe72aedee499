WITH advisors AS (
    SELECT client_id, user_id FROM client_advisor JOIN staff ON user_id = main_servuserid WHERE rec_status = '1'
), teams AS (
    SELECT client_id, user_id FROM service_rel JOIN staff USING (user_id) WHERE user_relatype = '2' AND rec_status = '1'
), cover AS (
    SELECT client_id,
           EXISTS (FROM advisors a WHERE a.client_id = c.client_id) AS has_advisor,
           EXISTS (FROM teams t WHERE t.client_id = c.client_id) AS has_team,
           EXISTS (FROM advisors a JOIN teams USING (client_id, user_id) WHERE a.client_id = c.client_id) AS overlap
    FROM counter_client c
)
SELECT client_id,
       CASE WHEN has_advisor AND has_team THEN 'advisor_not_in_team'
            WHEN has_advisor THEN 'no_team'
            WHEN has_team THEN 'no_advisor'
            ELSE 'unserved' END AS gap,
       count(*) AS holding_rows, sum(market_value)::DECIMAL(29, 2) AS market_value
FROM cover JOIN holding USING (client_id) WHERE NOT overlap GROUP BY client_id, gap
