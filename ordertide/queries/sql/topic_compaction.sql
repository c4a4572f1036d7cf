SELECT document_id, partition_id, record_offset, appended_at, operation, msg_value,
       count(*) OVER document - 1 AS superseded
FROM document_changes WHERE topic = 'orders-cdc'
WINDOW document AS (PARTITION BY document_id)
QUALIFY arrival = max(arrival) OVER document
