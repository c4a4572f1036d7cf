WITH erased AS (
    SELECT document_id, captured_at AS deleted_at FROM last_changes WHERE topic = 'customers-cdc' AND deleted
), removed AS (
    SELECT e.document_id, r.customer_id, r.name
    FROM erased e JOIN records r ON e.document_id IN (r.document_id, r.data ->> '_id')
    WHERE topic = 'customers-cdc' AND parse_fault IS NULL AND (operation = 'delete' AND r.document_id <> '') IS NOT TRUE
), identities AS (
    SELECT document_id, customer_id, left(name, 255) AS customer_name FROM removed
    UNION
    SELECT document_id, customer_id, left(name, 255) FROM customer_dump
)
SELECT *, document_id IN (SELECT document_id FROM customer_dump) AS in_dump,
       (SELECT count(*) FROM removed r WHERE r.document_id = e.document_id) AS records_removed,
       (SELECT count(*) FROM identities i JOIN warehouse_orders USING (customer_id, customer_name)
        WHERE i.document_id = e.document_id) AS orders_masked
FROM erased e
