SELECT client_id, nullif(concat(client_name, phonecode, email), '') AS contact_text,
       concat(client_name, '|', phonecode, '|', email) AS contact_line
FROM client_info
