SELECT account_id, attribute_id, CASE WHEN attribute_id <> 3 THEN attribute_value END AS attribute_value
FROM account_service_data
WHERE attribute_id IN (3, 4, 5) AND account_id IN (SELECT account_id FROM survivors)
ORDER BY account_id, attribute_id
