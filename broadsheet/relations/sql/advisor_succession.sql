WITH RECURSIVE ended(user_id, outcome, serving_user_id, hops) AS (
    SELECT user_id, IF(active, 'found', 'dead_end'), IF(active, user_id, NULL), IF(active, 0, NULL)
    FROM (SELECT *, rec_status IS NOT DISTINCT FROM '1' AS active FROM staff) s
    WHERE active OR NOT EXISTS (FROM staff n WHERE n.user_id = s.successor_id)
    UNION ALL
    SELECT s.user_id, outcome, serving_user_id, hops + 1
    FROM ended e JOIN staff s ON s.successor_id = e.user_id WHERE s.rec_status IS DISTINCT FROM '1'
)
SELECT client_id, main_servuserid, coalesce(outcome, IF(s.user_id IS NULL, 'dead_end', 'cycle')) AS outcome,
       serving_user_id, hops
FROM client_advisor
LEFT JOIN staff s ON s.user_id = main_servuserid
LEFT JOIN ended e ON e.user_id = main_servuserid
