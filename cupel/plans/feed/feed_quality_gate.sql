SELECT batch_id, count(*) AS records,
       count(*) FILTER (customer_id IS NULL OR created_at IS NULL OR phone IS NULL) AS rejected,
       rejected / records AS rejected_share,
       CASE WHEN rejected * 10 > records * 3 THEN 'held' ELSE 'admitted' END AS verdict
FROM (SELECT DISTINCT * FROM customer_feed)
GROUP BY batch_id
