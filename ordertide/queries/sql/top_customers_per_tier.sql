SELECT customer_tier,
       (row_number() OVER (PARTITION BY customer_tier ORDER BY sum(amount) DESC, customer_id))::INTEGER AS place,
       customer_id, sum(amount)::DECIMAL(20, 2) AS revenue, count(*) AS orders
FROM warehouse_orders WHERE status = 'delivered' AND customer_tier IS NOT NULL
GROUP BY customer_tier, customer_id
QUALIFY place <= 10
