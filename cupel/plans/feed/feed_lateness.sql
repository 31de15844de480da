WITH delays AS (
    SELECT coalesce(source_system, 'Unknown') AS sender,
           epoch_us(arrived_at) - epoch_us(created_at) AS micros,
           (micros - (micros % 1000000 + 1000000) % 1000000) // 1000000 AS delay
    FROM (SELECT DISTINCT * FROM customer_feed) LEFT JOIN load_batch USING (batch_id)
    WHERE created_at IS NOT NULL
)
SELECT sender AS source_system, count(*) AS records,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 86400) AS late,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY sender
