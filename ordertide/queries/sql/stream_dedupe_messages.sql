SELECT sha256(msg_value) AS value_sha256, operation, document_id, sent_at AS captured_at, partition_id, record_offset
FROM records WHERE topic = 'orders-cdc' AND parse_fault IS NULL
QUALIFY arrival = min(arrival) OVER (PARTITION BY msg_value)
