SELECT lag(customer_id, 1, 0) OVER (ORDER BY customer_id) + 1 AS gap_start,
       customer_id - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_keys
FROM (SELECT DISTINCT customer_id FROM raw_customer WHERE customer_id > 0)
QUALIFY missing_keys > 0
