SELECT customer_id, count(*) AS orders, count(*) FILTER (status IN ('pending', 'processing', 'shipped')) AS open_orders,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM order_docs ANTI JOIN customer_docs USING (customer_id)
GROUP BY ALL
