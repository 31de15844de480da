SELECT * EXCLUDE (padding) FROM raw_customer
