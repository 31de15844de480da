SELECT * FROM raw_customer
UNION ALL
SELECT * EXCLUDE (record_id, batch_id, arrived_at) FROM customer_feed
