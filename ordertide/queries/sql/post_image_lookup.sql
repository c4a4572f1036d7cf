SELECT DISTINCT change_id, document_key._id AS document_id, d.document_id IS NOT NULL AS found,
       order_id, customer_id, amount, status, created_at, updated_at
FROM change_feed LEFT JOIN order_docs d ON d.document_id = document_key._id
WHERE ns.coll = 'orders' AND operation_type = 'update'
