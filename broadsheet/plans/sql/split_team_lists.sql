-- uses: service_team
WITH lists AS (
    SELECT client_id, list_name, IF(list = '||', [], string_split(list[2:-2], '|')) AS pieces
    FROM (UNPIVOT service_team ON user_id_str, login_id_str, user_name_str INTO NAME list_name VALUE list)
), judged AS (
    SELECT *, min(len(pieces)) OVER client = max(len(pieces)) OVER client AS aligned
    FROM lists WINDOW client AS (PARTITION BY client_id)
)
SELECT client_id, list_name, generate_subscripts(pieces, 1)::INT AS place, unnest(pieces) AS entry, aligned
FROM judged
