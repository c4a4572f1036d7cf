SELECT stored.* FROM loaded_tables
WHERE job = 'snapshot' AND stored.order_id NOT IN (SELECT order_id FROM warehouse_orders)
