SELECT * FROM warehouse_orders WHERE processed_at >= '2024-04-01' AND processed_at < '2024-05-01'
