SELECT r.account_id, r.run_date,
       CASE WHEN EXISTS (SELECT 1 FROM account_list a WHERE a.id = r.account_id) THEN 'not_chosen' ELSE 'unregistered' END
         AS reason,
       count(DISTINCT (r.endpoint, r.seq)) AS responses
FROM responses r WHERE r.account_id NOT IN (SELECT account_id FROM chosen)
GROUP BY r.account_id, r.run_date
