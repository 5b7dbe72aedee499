SELECT * FROM service_rel WHERE user_relatype = '2'
