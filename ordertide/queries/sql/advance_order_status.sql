SELECT document_id, order_id, customer_id, o.status AS old_status,
       CASE o.status WHEN 'pending' THEN 'processing' WHEN 'processing' THEN 'shipped' ELSE 'delivered' END AS status,
       created_at, TIMESTAMP '2024-07-02' AS updated_at
FROM open_orders o
