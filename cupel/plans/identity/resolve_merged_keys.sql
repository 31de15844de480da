WITH RECURSIVE links AS (
    SELECT customer_id, merged_into
    FROM retired_key
    WHERE reason = 'merged' AND customer_id IS NOT NULL AND merged_into IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY retired_at DESC, merged_into) = 1
),
-- Walking backwards from the survivors never enters a cycle.
resolved (customer_id, survivor_id, hops) AS (
    SELECT customer_id, merged_into, 1
    FROM links
    WHERE merged_into NOT IN (SELECT customer_id FROM links)
    UNION ALL
    SELECT l.customer_id, r.survivor_id, r.hops + 1
    FROM resolved r JOIN links l ON l.merged_into = r.customer_id
)
SELECT customer_id, CASE WHEN hops IS NULL THEN 'cycle' ELSE 'resolved' END AS status, survivor_id,
       hops, (SELECT count(*) FROM raw_customer r WHERE r.customer_id = l.customer_id) AS raw_rows
FROM links l LEFT JOIN resolved USING (customer_id)
