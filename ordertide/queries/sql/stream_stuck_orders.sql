SELECT document_id, order_id, customer_id, status, captured_at AS last_change_at,
       captured_at + INTERVAL 72 HOURS AS due_at
FROM orders_mirror
WHERE status IN ('pending', 'processing', 'shipped') AND due_at < (SELECT max(appended_at) FROM order_topic)
