SELECT collection, document_id, customer_id, name, tier, order_id, amount, status, created_at, updated_at,
       absent_fields
FROM (
    SELECT 'customers' AS collection, * FROM customer_docs
    UNION ALL BY NAME
    SELECT 'orders' AS collection, * FROM order_docs
)
