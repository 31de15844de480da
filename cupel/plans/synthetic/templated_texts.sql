SELECT row_id, 'First' || row_id AS first_name, 'Last' || row_id AS last_name,
       'user' || row_id || '@example.com' AS email, 'Address ' || row_id AS address
FROM (SELECT row_number() OVER () AS row_id FROM raw_customer)
