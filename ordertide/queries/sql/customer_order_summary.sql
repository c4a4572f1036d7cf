SELECT customer_id,
       first(customer_name ORDER BY processed_at DESC NULLS LAST, order_id DESC) AS customer_name,
       first(customer_tier ORDER BY processed_at DESC NULLS LAST, order_id DESC) AS customer_tier,
       count(*) AS orders, count(*) FILTER (status IN ('pending', 'processing', 'shipped')) AS open_orders,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       min(order_created_at) AS first_order_at, max(order_created_at) AS last_order_at
FROM warehouse_orders
GROUP BY customer_id
