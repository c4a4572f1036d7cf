WITH turns AS (
    SELECT * FROM document_changes
    WHERE topic = 'orders-cdc' AND (deleted OR status IS NOT NULL)
    WINDOW in_order AS (PARTITION BY document_id ORDER BY seq)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_order OR status <> lag(status) OVER in_order
)
SELECT document_id, count(*) FILTER (NOT deleted) OVER in_order AS version, order_id, status,
       captured_at AS valid_from, lead(captured_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY document_id ORDER BY seq)
QUALIFY NOT deleted
