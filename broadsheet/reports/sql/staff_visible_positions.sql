-- uses: positions_with_teams
WITH shown AS (
    SELECT client_id, main_serv_id, coalesce(string_split(trim(user_id_str, '|'), '|')::BIGINT[], []) AS team,
           count(*) AS n
    FROM positions_with_teams GROUP BY client_id, main_serv_id, user_id_str
), seen AS (
    SELECT *, unnest(list_distinct(list_append(team, main_serv_id))) AS user_id FROM shown
)
SELECT user_id, coalesce(sum(n) FILTER (main_serv_id = user_id), 0)::BIGINT AS advisor_rows,
       coalesce(sum(n) FILTER (list_contains(team, user_id)), 0)::BIGINT AS team_rows,
       coalesce(sum(n), 0)::BIGINT AS visible_rows, count(DISTINCT client_id) AS visible_clients
FROM staff LEFT JOIN seen USING (user_id) GROUP BY user_id
