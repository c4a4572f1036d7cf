SELECT order_id, w.customer_id AS stored_customer_id, latest_customer_id, customer_name, customer_tier, amount
FROM orders_warehouse_stream w
JOIN (SELECT order_id, arg_max(customer_id, seq) AS latest_customer_id FROM accepted_events GROUP BY ALL)
    USING (order_id)
WHERE w.customer_id <> latest_customer_id
