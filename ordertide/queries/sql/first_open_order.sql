SELECT document_id, order_id, customer_id, status, created_at FROM open_orders ORDER BY document_id LIMIT 1
