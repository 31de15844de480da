-- DuckDB's levenshtein counts bytes. Each pair is therefore first rewritten with one byte for each
-- of its distinct code points, which leaves the distance in code points as it is.
WITH spellings AS (
    SELECT lower(trim(city, ' ')) AS spelling, count(*) AS row_count
    FROM raw_customer
    GROUP BY spelling
    HAVING spelling <> '' AND spelling NOT IN (SELECT lower(city) FROM known_city)
),
measured AS (
    SELECT spelling, city,
           list_distinct(string_split(spelling || name, '')) AS letters,
           array_to_string(letters, '') AS wide,
           array_to_string([chr(CAST(i + 1 AS INTEGER)) FOR i IN range(len(letters))], '')
               AS narrow,
           levenshtein(translate(spelling, wide, narrow), translate(name, wide, narrow)) AS distance
    FROM spellings JOIN (SELECT DISTINCT city, lower(city) AS name FROM known_city)
        ON abs(length(spelling) - length(name)) <= 2 AND levenshtein(spelling, name) <= 8
       AND (levenshtein(spelling, name) <= 2 OR strlen(spelling || name) > length(spelling || name))
),
nearest AS (
    SELECT spelling, city AS suggestion, CAST(distance AS INTEGER) AS distance
    FROM measured
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, city) = 1
)
SELECT spelling, row_count, suggestion, distance FROM spellings LEFT JOIN nearest USING (spelling)
