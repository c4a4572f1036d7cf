WITH writes AS (
    SELECT document_id, 'insert' AS kind, order_id, created_at AS changed_at FROM order_docs
    UNION ALL
    SELECT document_id, 'update', order_id, updated_at FROM order_docs
)
SELECT w.*, count(i.document_id) AS images
FROM writes w LEFT JOIN order_images i ON i.document_id = w.document_id
WHERE changed_at >= '2024-05-20' AND changed_at < '2024-06-17'
GROUP BY ALL
HAVING bool_or(if(kind = 'insert', i.operation = 'insert', i.updated_at = changed_at)) IS NOT TRUE
