-- DuckDB's levenshtein counts bytes. Each pair is therefore first rewritten with one byte for each
-- of its distinct code points, which leaves the distance in code points as it is.
WITH named AS (
    SELECT customer_id, lower(city) AS place, lower(full_name) AS name
    FROM prior_silver
    WHERE place NOT IN ('', 'unknown') AND NOT contains(name, 'unknown') AND length(name) >= 6
),
measured AS (
    SELECT a.customer_id, b.customer_id AS match_id,
           list_distinct(string_split(a.name || b.name, '')) AS letters,
           array_to_string(letters, '') AS wide,
           array_to_string([chr(CAST(i + 1 AS INTEGER)) FOR i IN range(len(letters))], '')
               AS narrow,
           levenshtein(translate(a.name, wide, narrow), translate(b.name, wide, narrow)) AS distance
    FROM named a JOIN named b USING (place)
    WHERE a.customer_id <> b.customer_id AND abs(length(a.name) - length(b.name)) <= 2
      AND levenshtein(a.name, b.name) <= 8
)
SELECT customer_id, match_id, CAST(distance AS INTEGER) AS distance
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, match_id) = 1
