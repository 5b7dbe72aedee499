-- uses: position_wide
SELECT sha256('trial:client_id:' || client_id) AS client_key,
    sha256('trial:fund_account:' || fund_account) AS account_key,
    sha256('trial:main_serv_id:' || main_serv_id) AS advisor_key,
    IF(suppressed, NULL, client_org_id) AS client_org_id, IF(suppressed, NULL, year(open_date)::INT) AS open_year,
    suppressed, is_available, product_code, product_name
FROM (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY client_org_id, year(open_date)) < 5 AS suppressed
    FROM position_wide
)
