SELECT DISTINCT *, CAST(arrived_at AS DATE) AS arrival_day FROM customer_feed
