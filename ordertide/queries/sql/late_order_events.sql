SELECT partition_id, record_offset, order_id, version_at, max(version_at) OVER so_far AS newest_at,
       date_diff('microsecond', version_at, newest_at) AS behind_micros, lead(seq) OVER so_far IS NULL AS is_last
FROM (SELECT *, coalesce(order_updated_at, order_created_at) AS version_at FROM order_events)
WHERE source = 'orders-cdc' AND order_id IS NOT NULL AND version_at IS NOT NULL
WINDOW so_far AS (PARTITION BY order_id ORDER BY seq)
QUALIFY version_at < newest_at
