WITH arrivals AS (
    SELECT batch_id, list(arrived_at ORDER BY arrived_at) AS times
    FROM (SELECT DISTINCT record_id, batch_id, arrived_at FROM customer_feed)
    GROUP BY batch_id
)
SELECT batch_id, target_rows, coalesce(len(times), 0) AS received,
       times[target_rows] AS completed_at,
       CASE WHEN completed_at IS NULL THEN 'incomplete'
            WHEN completed_at <= opened_at + INTERVAL 1 HOUR THEN 'on_time'
            ELSE 'late' END AS status
FROM load_batch LEFT JOIN arrivals USING (batch_id)
WHERE target_rows >= 1
