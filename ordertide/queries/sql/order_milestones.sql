SELECT document_id, arg_max_null(order_id, seq) AS order_id,
       min(captured_at) FILTER (status = 'pending') AS pending_at,
       min(captured_at) FILTER (status = 'processing') AS processing_at,
       min(captured_at) FILTER (status = 'shipped') AS shipped_at,
       min(captured_at) FILTER (status = 'delivered') AS delivered_at,
       date_diff('microsecond', pending_at, delivered_at) AS lead_micros,
       arg_max_null(status, seq) AS last_status,
       document_id IN (SELECT document_id FROM document_changes WHERE topic = 'orders-cdc' AND deleted) AS deleted
FROM order_images
GROUP BY document_id
