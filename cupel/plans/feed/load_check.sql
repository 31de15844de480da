WITH loaded AS (
    SELECT batch_id, count(DISTINCT record_id) AS n FROM customer_feed GROUP BY batch_id
)
SELECT batch_id, target_rows, coalesce(n, 0) AS loaded_rows,
       loaded_rows - target_rows AS difference,
       CASE WHEN load_batch.batch_id IS NULL THEN 'unplanned'
            WHEN target_rows IS NULL THEN 'no_target'
            WHEN difference > 0 THEN 'over' WHEN difference < 0 THEN 'short' ELSE 'ok' END AS status
FROM load_batch FULL JOIN loaded USING (batch_id)
