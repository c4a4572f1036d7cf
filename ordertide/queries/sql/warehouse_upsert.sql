SELECT n.*, if(o.order_id IS NULL, 'inserted', 'updated') AS action, events,
       o.status AS old_status, o.amount AS old_amount
FROM orders_warehouse_stream n
JOIN (SELECT order_id, count(*) AS events FROM accepted_events GROUP BY ALL) e ON e.order_id = n.order_id
LEFT JOIN warehouse_orders o ON o.order_id = n.order_id
