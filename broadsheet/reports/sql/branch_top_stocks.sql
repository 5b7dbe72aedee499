-- uses: position_wide
WITH held AS (
    SELECT client_org_id, product_code, count(DISTINCT client_id) AS holders
    FROM position_wide GROUP BY client_org_id, product_code
), branches AS (
    SELECT client_org_id, count(DISTINCT client_id) AS clients FROM position_wide GROUP BY client_org_id
)
SELECT client_org_id,
       (row_number() OVER (PARTITION BY client_org_id ORDER BY holders DESC, product_code))::INT AS place,
       product_code, holders, holders / clients AS share
FROM held JOIN branches USING (client_org_id) QUALIFY place <= 10
