SELECT date_trunc('hour', arrived_at) AS window_start, count(*) AS records,
       count(*) - count(customer_id) AS null_key,
       count(*) - count(created_at) AS null_created_at,
       count(*) - count(phone) AS null_phone,
       count(*) - count(email) AS null_email,
       count(*) FILTER (
           customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
       ) AS eligible
FROM (SELECT DISTINCT * FROM customer_feed)
GROUP BY window_start
