SELECT campaign_id, count(*) AS accounts, min(account_id) AS first_account_id, max(account_id) AS last_account_id
FROM chosen GROUP BY campaign_id HAVING count(*) >= 2
