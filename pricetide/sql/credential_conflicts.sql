SELECT account_id, attribute_id, count(DISTINCT attribute_value) AS "values",
       CASE WHEN attribute_id <> 3 THEN max(attribute_value) END AS chosen_value
FROM account_service_data WHERE attribute_id IN (3, 4, 5) AND attribute_value IS NOT NULL
GROUP BY account_id, attribute_id HAVING count(DISTINCT attribute_value) >= 2
