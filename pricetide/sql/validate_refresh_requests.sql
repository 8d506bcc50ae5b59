SELECT request_id, timezone('UTC', received_at) AS received_at, kind IS NOT NULL AS valid, kind,
       CASE WHEN kind = 'tenant' THEN [one] WHEN kind = 'tenants' THEN many END AS tenants
FROM requests_valid
