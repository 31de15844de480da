WITH judged AS (
    SELECT customer_id,
           CASE WHEN customer_id IS NULL THEN 'key' WHEN created_at IS NULL THEN 'time'
                WHEN phone IS NULL THEN 'phone' ELSE 'eligible' END AS verdict
    FROM raw_customer
),
counted AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (verdict = 'key') AS null_key,
           count(*) FILTER (verdict = 'time') AS null_created_at,
           count(*) FILTER (verdict = 'phone') AS null_phone,
           count(*) FILTER (verdict = 'eligible') AS eligible_rows,
           count(DISTINCT customer_id) FILTER (verdict = 'eligible') AS silver_rows
    FROM judged
)
SELECT raw_rows, null_key, null_created_at, null_phone, eligible_rows,
       eligible_rows - silver_rows AS superseded_rows, silver_rows,
       silver_rows / nullif(raw_rows, 0) AS kept_share
FROM counted
