SELECT client_id, main_servuserid, login_id AS main_serv_hrid, user_name AS main_serv_name,
       phonecode AS main_serv_telephone
FROM client_advisor JOIN staff ON user_id = main_servuserid
