SELECT document_id,
       CASE WHEN m.captured_at IS NULL THEN 'insert' WHEN d.absent_fields IS NULL THEN 'delete' ELSE 'update' END
           AS operation,
       d.order_id, d.status
FROM order_docs d FULL JOIN orders_mirror m USING (document_id)
WHERE m.captured_at IS NULL OR d.absent_fields IS NULL
   OR (d.order_id, d.customer_id, try_cast(d.amount::VARCHAR AS DECIMAL(10, 2)), d.status, d.created_at, d.updated_at)
      IS DISTINCT FROM (m.order_id, m.customer_id, m.amount, m.status, m.created_at, m.updated_at)
