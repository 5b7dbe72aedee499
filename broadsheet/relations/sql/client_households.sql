WITH RECURSIVE contacts AS (
    SELECT client_id, regexp_replace(phonecode, '[^0-9]', '', 'g') AS contact
    FROM client_info WHERE regexp_matches(phonecode, '[1-9]')
    UNION ALL
    SELECT client_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM client_info WHERE contains(email, '@')
), links AS (
    SELECT DISTINCT a.client_id AS one, b.client_id AS other
    FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.client_id <> b.client_id
), reached(client_id, member) AS (
    SELECT client_id, client_id FROM client_info
    UNION
    SELECT client_id, other FROM reached JOIN links ON one = member
)
SELECT client_id, min(member) AS household_id, count(*) AS members FROM reached GROUP BY client_id
