WITH records AS (
    SELECT DISTINCT *, customer_id IS NULL OR created_at IS NULL OR phone IS NULL AS incomplete
    FROM customer_feed
),
batches AS (
    SELECT batch_id,
           CASE WHEN min(arrived_at) < TIMESTAMP '2026-01-15' THEN 1 ELSE 2 END AS run_no,
           10 * count_if(incomplete) > 3 * count(*) AS held
    FROM records
    GROUP BY batch_id
),
gated AS (
    SELECT *,
           CASE WHEN customer_id IN (SELECT customer_id FROM retired_key WHERE reason = 'erased')
                THEN 'erased'
                WHEN held THEN 'held'
                WHEN incomplete THEN 'rejected' END AS refusal
    FROM records JOIN batches USING (batch_id)
),
newest AS (
    SELECT record_id, customer_id, run_no, created_at
    FROM gated
    WHERE refusal IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, run_no
        ORDER BY created_at DESC,
                 coalesce(lower(trim(email, ' ')), 'Unknown'),
                 regexp_replace(phone, '[^0-9+]', '', 'g'),
                 coalesce(trim(address, ' '), 'Unknown'),
                 coalesce(trim(city, ' '), 'Unknown'),
                 coalesce(trim(country, ' '), 'Unknown'),
                 coalesce(trim(first_name, ' '), 'Unknown'),
                 coalesce(trim(last_name, ' '), 'Unknown'),
                 record_id
    ) = 1
),
applied AS (
    SELECT n.record_id
    FROM newest n
    LEFT JOIN prior_silver p USING (customer_id)
    LEFT JOIN newest e ON e.customer_id = n.customer_id AND e.run_no = n.run_no - 1
    WHERE coalesce(n.created_at > p.created_at, true) AND coalesce(n.created_at > e.created_at, true)
)
SELECT record_id, batch_id, run_no,
       coalesce(refusal, if(record_id IN (FROM applied), 'applied', 'superseded')) AS outcome
FROM gated
