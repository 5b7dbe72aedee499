-- uses: position_wide, service_team
SELECT w.*, user_id_str, login_id_str, user_name_str
FROM position_wide w LEFT JOIN service_team USING (client_id)
