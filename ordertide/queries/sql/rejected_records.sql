SELECT partition_id, record_offset, 'parse' AS stage, parse_fault AS reason, msg_value
FROM envelopes WHERE topic = 'orders-cdc' AND parse_fault IS NOT NULL
UNION ALL
SELECT partition_id, record_offset, 'enrich', 'bad_payload', msg_value
FROM envelopes
WHERE topic = 'orders-cdc' AND operation IN ('insert', 'update') AND json_type(data) NOT IN ('OBJECT', 'NULL')
UNION ALL
SELECT partition_id, record_offset, 'write', reason, msg_value
FROM checked_events WHERE source = 'orders-cdc' AND customers = 'stored' AND reason IS NOT NULL
