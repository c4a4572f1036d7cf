SELECT status, customer_tier, count(*) AS orders, sum(amount)::DECIMAL(20, 2) AS amount
FROM orders_warehouse_stream
GROUP BY ALL
