WITH split AS (
    SELECT line_id, file_name,
           regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){9}') AS has_shape,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                 ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM export_line
    WHERE trim(line, ' ') <> ''
      AND line <> 'customer_id,first_name,last_name,email,phone,address,city,country,'
                  || 'created_at,padding'
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(f[1] AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(
                    f[9], ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *'
                ) AND trim(f[9], ' ') >= '0001'
                THEN TRY_CAST(trim(f[9], ' ') AS TIMESTAMP) END AS created_at,
           CASE WHEN NOT has_shape THEN 'bad_shape'
                WHEN f[1] IS NOT NULL AND customer_id IS NULL THEN 'bad_key'
                WHEN f[9] IS NOT NULL AND created_at IS NULL THEN 'bad_time'
                ELSE 'loaded' END AS status
    FROM split
)
SELECT line_id, file_name, status, customer_id, f[2] AS first_name, f[3] AS last_name,
       f[4] AS email, f[5] AS phone, f[6] AS address, f[7] AS city, f[8] AS country, created_at,
       f[10] AS padding
FROM typed
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, file_name, status FROM typed WHERE status <> 'loaded'
