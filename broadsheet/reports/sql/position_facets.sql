-- uses: position_wide
SELECT concat(1 - grouping(client_org_id), 1 - grouping(is_available), 1 - grouping(product_code)) AS facets,
       client_org_id, is_available, product_code, count(*) AS export_rows, count(DISTINCT client_id) AS clients
FROM position_wide GROUP BY CUBE (client_org_id, is_available, product_code) HAVING count(*) > 0
