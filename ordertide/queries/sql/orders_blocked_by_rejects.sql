SELECT order_id, reason, status AS missed_status, partition_id, record_offset, appended_at AS rejected_at,
       max(appended_at) FILTER (reason IS NULL) OVER same_order AS last_accepted_at
FROM checked_events
WHERE source = 'orders-cdc' AND customers = 'stored' AND order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY seq = max(seq) OVER same_order AND reason IS NOT NULL
