SELECT fund_account, open_date, open_date::DATE::TIMESTAMP AS day_start,
       open_date::DATE + INTERVAL '1 day 4 hours 12 minutes' AS next_run_at
FROM client_account
