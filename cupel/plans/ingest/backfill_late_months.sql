SELECT CAST(date_trunc('month', created_at) AS DATE) AS created_month,
       count(*) FILTER (arrived_at < TIMESTAMP '2026-01-22') AS rows_before,
       count(*) AS rows_after,
       rows_after > rows_before AS rewritten
FROM (SELECT DISTINCT record_id, arrived_at, created_at FROM customer_feed)
GROUP BY created_month
