SELECT versions, count(*) AS customers, min(customer_id) AS smallest_key,
       count(*) * (versions - 1) AS surplus_rows,
       count(*) * versions / (SELECT count(customer_id) FROM raw_customer) AS row_share
FROM (
    SELECT customer_id, count(*) AS versions
    FROM raw_customer
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
GROUP BY versions
