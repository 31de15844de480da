SELECT * FROM raw_customer
