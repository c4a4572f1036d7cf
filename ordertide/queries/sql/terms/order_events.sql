-- Inserts and updates from the orders topic, from the feed, and from a snapshot of the collection.
SELECT topic AS source, partition_id, record_offset, appended_at, msg_value, data,
       if(topic = 'feed', record_offset, arrival) AS seq, coalesce(sent_at, appended_at) AS captured_at,
       operation AS cdc_operation, order_id, customer_id,
       if(list_contains(fields, 'amount'), amount, 0)::DECIMAL(10, 2) AS amount,
       if(list_contains(fields, 'status'), status, 'unknown') AS status,
       created_at AS order_created_at, updated_at AS order_updated_at,
       list_filter(['amount', 'status'], lambda field: NOT list_contains(fields, field)) AS defaulted,
       if(amount_text IS NOT NULL AND r.amount IS NULL, ['amount'], [])
           || if(created_text IS NOT NULL AND created_at IS NULL, ['created_at'], [])
           || if(updated_text IS NOT NULL AND updated_at IS NULL, ['updated_at'], []) AS unreadable
FROM records r
WHERE has_payload AND operation IN ('insert', 'update')
  AND (topic = 'orders-cdc' OR topic = 'feed' AND collection = 'orders')
UNION ALL BY NAME
SELECT 'snapshot' AS source, row_number() OVER (ORDER BY document_id) AS seq, 'insert' AS cdc_operation,
       order_id, customer_id, try_cast(given::VARCHAR AS DECIMAL(10, 2)) AS amount,
       if(list_contains(absent_fields, 'status'), 'unknown', status) AS status,
       created_at AS order_created_at, updated_at AS order_updated_at,
       if(given IS NOT NULL AND try_cast(given::VARCHAR AS DECIMAL(10, 2)) IS NULL, ['amount'], []) AS unreadable
FROM (SELECT *, if(list_contains(absent_fields, 'amount'), 0, amount) AS given FROM order_docs)
