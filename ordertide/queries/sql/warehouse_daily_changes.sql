WITH states AS (
    SELECT order_id, NULL::DATE AS day, status, amount, customer_tier, 0 AS events FROM warehouse_orders
    UNION ALL
    SELECT order_id, appended_at::DATE, status, amount, customer_tier, count(*) OVER that_day
    FROM accepted_events
    WINDOW that_day AS (PARTITION BY order_id, appended_at::DATE)
    QUALIFY seq = max(seq) OVER that_day
)
SELECT day, order_id, if(row_number() OVER days = 1, 'inserted', 'updated') AS action,
       lag(status) OVER days AS old_status, status, lag(amount) OVER days AS old_amount, amount,
       lag(customer_tier) OVER days AS old_tier, customer_tier, events
FROM states
WINDOW days AS (PARTITION BY order_id ORDER BY day NULLS FIRST)
QUALIFY day IS NOT NULL AND (old_status IS DISTINCT FROM status OR old_amount IS DISTINCT FROM amount
                             OR old_tier IS DISTINCT FROM customer_tier)
