WITH edits AS (
    SELECT DISTINCT record_id, customer_id, created_at
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
marked AS (
    SELECT *, coalesce(
               created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
                            + INTERVAL 30 MINUTES,
               true
           ) AS opens
    FROM edits
),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY created_at) AS burst_no
    FROM marked
)
SELECT customer_id, min(created_at) AS burst_start, max(created_at) AS burst_end,
       count(*) AS records
FROM numbered
GROUP BY customer_id, burst_no
