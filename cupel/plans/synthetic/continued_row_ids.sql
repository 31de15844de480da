SELECT (SELECT count(*) FROM raw_customer) + row_number() OVER () AS row_id FROM customer_feed
