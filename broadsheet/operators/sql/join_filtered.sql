SELECT client_id, user_id, login_id, user_name
FROM service_rel JOIN staff USING (user_id)
WHERE user_relatype = '2' AND rec_status = '1'
