WITH field_values AS (
    SELECT record_offset AS change_id, document_id, appended_at AS changed_at,
           unnest(['order_id', 'customer_id', 'status', 'amount']) AS field,
           unnest([order_id, customer_id, status, amount::VARCHAR]) AS new_value
    FROM records
    WHERE topic = 'feed' AND collection = 'orders' AND operation IN ('insert', 'update', 'replace')
      AND document_id IS NOT NULL AND has_payload
)
SELECT change_id, field, document_id, changed_at, lag(new_value) OVER in_order AS old_value, new_value
FROM field_values
WINDOW in_order AS (PARTITION BY document_id, field ORDER BY change_id)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
