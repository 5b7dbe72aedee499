SELECT client_id,
       concat('|', string_agg(branch_no::VARCHAR, '|' ORDER BY branch_no), '|') AS org_id_str,
       concat('|', string_agg(nullif(organization_name, ''), '|' ORDER BY branch_no), '|') AS org_name_str
FROM (SELECT DISTINCT client_id, branch_no FROM client_account) JOIN org_unit ON organization_id = branch_no
GROUP BY client_id
