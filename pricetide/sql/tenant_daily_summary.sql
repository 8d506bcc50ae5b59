SELECT c.tenant_id, d.run_date, count(*) AS chosen, count(h.n) AS refreshed, coalesce(sum(h.n), 0) AS products,
       coalesce(sum(i.n), 0) AS issues
FROM chosen c CROSS JOIN run_dates d
LEFT JOIN (SELECT account_id, date, count(*) AS n FROM history GROUP BY ALL) h
  ON h.account_id = c.account_id AND h.date = d.run_date
LEFT JOIN (SELECT account_id, run_date, count(*) AS n FROM issues_all GROUP BY ALL) i
  ON i.account_id = c.account_id AND i.run_date = d.run_date
GROUP BY c.tenant_id, d.run_date
