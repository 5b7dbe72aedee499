SELECT fund_account, client_id, ceil(fund_account * 0.001)::BIGINT AS batch_sub_id, batch_sub_id % 8 + 1 AS batch_id
FROM client_account
