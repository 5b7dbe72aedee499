-- uses: judged_quotas
SELECT client_id, fact_name, fact_value, quota, verdict FROM judged_quotas
