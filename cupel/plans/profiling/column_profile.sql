WITH cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_customer)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT column_name, value, count(*) AS n,
           CASE WHEN column_name NOT IN ('customer_id', 'created_at') THEN value END AS text
    FROM cells
    GROUP BY column_name, value
)
SELECT column_name,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_count,
       count(value) AS distinct_count,
       CASE WHEN column_name NOT IN ('customer_id', 'created_at')
            THEN CAST(coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0) AS BIGINT)
            END AS blank_count,
       CAST(min(length(text)) AS INTEGER) AS min_length,
       CAST(max(length(text)) AS INTEGER) AS max_length,
       any_value(text ORDER BY n DESC, text) AS top_value,
       max(n) FILTER (text IS NOT NULL) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_customer)) LEFT JOIN counted USING (column_name)
GROUP BY column_name
