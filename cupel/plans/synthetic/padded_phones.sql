SELECT row_id, printf('+1-555-%04d', row_id % 10000) AS phone
FROM (SELECT row_number() OVER () AS row_id FROM raw_customer)
