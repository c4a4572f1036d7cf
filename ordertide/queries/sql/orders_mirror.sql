SELECT document_id, order_id, customer_id, amount, status, created_at, updated_at, operation, captured_at
FROM last_changes WHERE topic = 'orders-cdc' AND NOT deleted
