WITH sources AS (
    SELECT * FROM order_events WHERE source = 'snapshot' AND order_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
)
SELECT coalesce(s.order_id, w.order_id) AS order_id,
       CASE WHEN w.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra' ELSE 'different' END AS finding,
       if(finding = 'different',
          if(s.customer_id IS DISTINCT FROM w.customer_id, ['customer_id'], [])
              || if(s.amount IS DISTINCT FROM w.amount, ['amount'], [])
              || if(s.status IS DISTINCT FROM w.status, ['status'], [])
              || if(s.order_updated_at IS DISTINCT FROM w.order_updated_at, ['updated_at'], []),
          []) AS differing,
       s.status AS source_status, w.status AS warehouse_status, s.amount AS source_amount, w.amount AS warehouse_amount
FROM sources s FULL JOIN warehouse_orders w ON s.order_id = w.order_id
WHERE finding <> 'different' OR len(differing) > 0
