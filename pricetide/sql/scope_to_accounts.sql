SELECT s.account_id, s.endpoint, s.run_date, s.seq, c.campaign_id, s.http_status, s.body
FROM sr s JOIN chosen c USING (account_id)
WHERE s.endpoint IN ('mappings', 'offers', 'suggestions', 'tariffs')
