WITH accounts AS (
    SELECT client_id, list({'fund_account': fund_account, 'branch_no': branch_no} ORDER BY fund_account) AS accounts
    FROM client_account GROUP BY client_id
), positions AS (
    SELECT client_id,
           list({'stock_code': stock_code, 'lots': lots, 'quantity': quantity} ORDER BY stock_code) AS positions
    FROM (SELECT client_id, stock_code, count(*) AS lots, sum(quantity)::BIGINT AS quantity
          FROM holding WHERE stock_code IS NOT NULL GROUP BY client_id, stock_code)
    GROUP BY client_id
), teams AS (
    SELECT client_id, list(DISTINCT user_id ORDER BY user_id) AS team
    FROM service_rel JOIN staff USING (user_id)
    WHERE user_relatype = '2' AND rec_status = '1' GROUP BY client_id
)
SELECT client_id, client_name, coalesce(a.accounts, []) AS accounts, coalesce(p.positions, []) AS positions,
       coalesce(team, []) AS team
FROM counter_client
LEFT JOIN client_info USING (client_id)
LEFT JOIN accounts a USING (client_id)
LEFT JOIN positions p USING (client_id)
LEFT JOIN teams USING (client_id)
