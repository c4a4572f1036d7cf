SELECT collection, business_key, count(*) AS documents, min(document_id) AS first_document_id,
       max(document_id) AS last_document_id, count(DISTINCT content) AS variants
FROM (
    SELECT 'orders' AS collection, order_id AS business_key, document_id, [customer_id, status] AS content
    FROM order_docs
    UNION ALL
    SELECT 'customers', customer_id, document_id, [name, tier] FROM customer_docs
)
WHERE business_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
