SELECT a.*, client_name, phonecode AS client_telephone, email AS client_email
FROM client_account a JOIN client_info USING (client_id)
