SELECT record_id, batch_id,
       (SELECT count(*) FROM raw_customer)
           + row_number() OVER (ORDER BY batch_id, arrived_at, record_id) AS row_id
FROM (SELECT DISTINCT record_id, batch_id, arrived_at FROM customer_feed)
