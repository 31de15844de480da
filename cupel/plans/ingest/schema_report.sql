WITH expected AS (
    SELECT table_name, column_name,
           CASE column_name WHEN 'customer_id' THEN 'bigint' WHEN 'created_at' THEN 'timestamp_ntz'
                ELSE 'string' END AS expected_type
    FROM unnest(['raw_customer', 'customer_feed', 'staged_customer']) t (table_name),
         unnest(['customer_id', 'first_name', 'last_name', 'email', 'phone', 'address', 'city',
                 'country', 'created_at', 'padding']) c (column_name)
),
found AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           is_nullable = 'YES' AS nullable
    FROM information_schema.columns
    WHERE table_name IN (SELECT table_name FROM expected)
)
SELECT table_name, column_name, position, data_type, nullable, expected_type,
       CASE WHEN data_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN data_type <> expected_type THEN 'wrong_type' ELSE 'ok' END AS status
FROM found FULL JOIN expected USING (table_name, column_name)
