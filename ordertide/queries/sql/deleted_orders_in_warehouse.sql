WITH deletions AS (
    SELECT document_id, min(captured_at) FILTER (deleted) AS deleted_at,
           arg_max(order_id, seq) FILTER (NOT deleted AND order_id IS NOT NULL) AS order_id
    FROM document_changes WHERE topic = 'orders-cdc'
    GROUP BY document_id HAVING bool_or(deleted)
)
SELECT d.*, w.order_id IS NOT NULL AS in_warehouse, status, amount,
       EXISTS (SELECT 1 FROM order_docs o WHERE o.order_id = d.order_id) AS id_in_use
FROM deletions d LEFT JOIN orders_warehouse_stream w ON w.order_id = d.order_id
