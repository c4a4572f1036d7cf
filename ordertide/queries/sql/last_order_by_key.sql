SELECT document_id, order_id, customer_id, status, created_at
FROM order_docs WHERE order_id IS NOT NULL
ORDER BY order_id DESC, document_id LIMIT 1
