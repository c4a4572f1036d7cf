SELECT e.partition_id, e.record_offset, e.order_id, e.customer_id, e.captured_at,
       CASE WHEN h.seq IS NOT NULL THEN h.tier_or_default WHEN c.is_first THEN c.tier ELSE 'Bronze' END
           AS customer_tier,
       CASE WHEN h.seq IS NOT NULL THEN 'history' WHEN c.is_first THEN 'current' ELSE 'default' END AS tier_source,
       h.captured_at AS tier_since
FROM order_events e
LEFT JOIN customer_entries c ON c.customer_id = e.customer_id AND c.is_first
LEFT JOIN (SELECT * FROM document_changes WHERE topic = 'customers-cdc' AND NOT deleted) h
    ON h.customer_id = e.customer_id AND h.captured_at <= e.captured_at
WHERE e.source = 'orders-cdc'
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY h.seq DESC) = 1
