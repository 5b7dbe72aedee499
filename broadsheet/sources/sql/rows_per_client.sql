SELECT client_id,
       (SELECT count(*) FROM client_account t WHERE t.client_id = c.client_id) AS accounts,
       (SELECT count(*) FROM holding t WHERE t.client_id = c.client_id) AS holdings,
       (SELECT count(*) FROM service_rel t WHERE t.client_id = c.client_id) AS links
FROM counter_client c
