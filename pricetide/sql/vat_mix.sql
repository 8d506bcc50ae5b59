SELECT account_id, date, vat, count(*) AS products FROM history GROUP BY account_id, date, vat
