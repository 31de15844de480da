WITH ranges AS (
    SELECT CAST(k AS INTEGER) AS range_no,
           CASE WHEN k > 1 THEN 5 + 1249999 * (k - 1) END AS lower_bound,
           CASE WHEN k < 8 THEN 5 + 1249999 * k END AS upper_bound
    FROM range(1, 9) numbers (k)
),
keys AS (SELECT customer_id, count(*) AS n FROM raw_customer GROUP BY customer_id)
SELECT range_no, lower_bound, upper_bound,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       row_count / (SELECT nullif(count(*), 0) FROM raw_customer) AS share,
       coalesce(max(n) FILTER (customer_id IS NOT NULL), 0) AS top_key_rows
FROM ranges
LEFT JOIN keys ON (lower_bound IS NULL OR coalesce(customer_id, 0) >= lower_bound)
              AND (upper_bound IS NULL OR coalesce(customer_id, 0) < upper_bound)
GROUP BY range_no, lower_bound, upper_bound
