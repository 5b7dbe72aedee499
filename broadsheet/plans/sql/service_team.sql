SELECT client_id,
       concat('|', string_agg(user_id::VARCHAR, '|' ORDER BY user_id), '|') AS user_id_str,
       concat('|', string_agg(nullif(login_id, ''), '|' ORDER BY user_id), '|') AS login_id_str,
       concat('|', string_agg(nullif(user_name, ''), '|' ORDER BY user_id), '|') AS user_name_str
FROM service_rel JOIN staff USING (user_id)
WHERE user_relatype = '2' AND rec_status = '1'
GROUP BY client_id
