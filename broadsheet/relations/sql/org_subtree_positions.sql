WITH RECURSIVE subtree(organization_id, unit) AS (
    SELECT organization_id, organization_id FROM org_unit
    UNION
    SELECT s.organization_id, o.organization_id FROM subtree s JOIN org_unit o ON o.parent_id = s.unit
), depths(organization_id, depth) AS (
    SELECT organization_id, 0 FROM org_unit o WHERE NOT EXISTS (FROM org_unit p WHERE p.organization_id = o.parent_id)
    UNION ALL
    SELECT o.organization_id, depth + 1 FROM depths d JOIN org_unit o ON o.parent_id = d.organization_id
), sizes AS (
    SELECT organization_id, count(DISTINCT unit) AS units, count(fund_account) AS accounts,
           count(DISTINCT client_id) AS clients
    FROM subtree LEFT JOIN client_account ON branch_no = unit GROUP BY organization_id
), lots AS (
    SELECT organization_id, count(*) AS holding_rows
    FROM (SELECT DISTINCT organization_id, client_id FROM subtree JOIN client_account ON branch_no = unit)
    JOIN holding USING (client_id) GROUP BY organization_id
)
SELECT organization_id, depth, units, accounts, clients, coalesce(holding_rows, 0) AS holding_rows
FROM sizes LEFT JOIN depths USING (organization_id) LEFT JOIN lots USING (organization_id)
