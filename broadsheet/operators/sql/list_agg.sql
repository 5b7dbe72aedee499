SELECT client_id, string_agg(nullif(stock_name, ''), '|' ORDER BY stock_code, stock_name) AS stock_name_str
FROM (SELECT DISTINCT client_id, stock_code FROM holding) JOIN stock USING (stock_code)
GROUP BY client_id
