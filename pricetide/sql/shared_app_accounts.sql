SELECT l.account_id, l.app_id AS oauth_client_id, o.owner_account_id FROM (
  SELECT a.account_id, max(a.app_id) AS app_id
  FROM app_rows a JOIN cands c USING (account_id)
  WHERE a.account_id NOT IN (SELECT account_id FROM survivors) GROUP BY a.account_id
) l JOIN owners o ON o.app_id = l.app_id
