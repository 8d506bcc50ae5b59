SELECT DISTINCT r.request_id, a.account_id, a.campaign_id
FROM requests_valid r, LATERAL (
  SELECT s.account_id, cr.campaign_id FROM (
    SELECT DISTINCT min(c.account_id) OVER (PARTITION BY a.app_id) AS account_id
    FROM app_rows a JOIN cands c USING (account_id)
    WHERE r.kind = 'all' OR list_contains(CASE WHEN r.kind = 'tenant' THEN [r.one] ELSE r.many END, c.tenant_id)
  ) s JOIN creds cr USING (account_id)
  WHERE cr.has_token AND cr.oauth_client_id IS NOT NULL AND cr.campaign_id IS NOT NULL
) a
WHERE r.kind IS NOT NULL
