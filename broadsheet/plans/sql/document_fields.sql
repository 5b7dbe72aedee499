-- uses: positions_with_teams
-- Six more fields are always present: the id, chunk, batch, operation and two audit times.
SELECT client_id, fund_account, strftime(open_date, '%Y-%m-%d %H:%M:%S') AS open_date, client_name, product_code,
       user_name_str, (list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) + 6)::INT AS field_count
FROM positions_with_teams
