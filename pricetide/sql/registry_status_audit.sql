SELECT id, client_id, status_1 FROM account_list
WHERE status_1 IS NOT NULL AND status_1 <> 'Active'
  AND lower(regexp_replace(status_1, '^\s+|\s+$', '', 'g')) = 'active'
