WITH draws AS (
    SELECT client_id, place, ('0x' || left(md5(concat_ws(':', 42, client_id, place)), 8))::BIGINT % 94 AS draw
    FROM (SELECT client_id, unnest(range(1, 11)) AS place FROM counter_client)
)
SELECT client_id,
       string_agg(substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789'
                         || '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', draw + 1, 1), '' ORDER BY place) AS token
FROM draws GROUP BY client_id
