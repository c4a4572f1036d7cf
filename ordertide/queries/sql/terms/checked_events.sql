-- Enriched events with the first constraint that each breaks, and with excess spaces cut.
SELECT * REPLACE (if(length(rtrim(order_id, ' ')) > 50, order_id, left(order_id, 50)) AS order_id,
                  left(customer_id, 50) AS customer_id,
                  left(customer_name, 255) AS customer_name, left(customer_tier, 20) AS customer_tier,
                  if(length(rtrim(status, ' ')) > 20, status, left(status, 20)) AS status),
       CASE WHEN order_id IS NULL OR customer_id IS NULL OR status IS NULL
                 OR amount IS NULL AND NOT list_contains(unreadable, 'amount') THEN 'missing_value'
            WHEN length(rtrim(order_id, ' ')) > 50 OR length(rtrim(customer_id, ' ')) > 50
                 OR length(rtrim(customer_name, ' ')) > 255 OR length(rtrim(customer_tier, ' ')) > 20
                 OR length(rtrim(status, ' ')) > 20 THEN 'too_long'
            WHEN list_contains(unreadable, 'amount') THEN 'bad_amount'
            WHEN len(unreadable) > 0 THEN 'bad_time' END AS reason,
       TIMESTAMP '2024-07-02' AS processed_at
FROM enriched_events
