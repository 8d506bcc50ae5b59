SELECT c.account_id, d.run_date FROM chosen c, (SELECT DISTINCT run_date FROM responses) d
WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.account_id = c.account_id AND r.endpoint = 'mappings'
                  AND r.run_date = d.run_date)
