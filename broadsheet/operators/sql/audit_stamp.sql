SELECT *, '1' AS operate_type, TIMESTAMP '2025-07-01 04:12:00' AS create_time, create_time AS update_time
FROM client_account
