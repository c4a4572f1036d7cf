SELECT order_id, first_value(c.customer_id) OVER in_order AS customer_id, customer_name, customer_tier, amount,
       status, first_value(c.order_created_at) OVER in_order AS order_created_at, order_updated_at,
       processed_at, cdc_operation
FROM (SELECT *, 0 AS seq FROM warehouse_orders UNION ALL BY NAME SELECT * FROM accepted_events) c
WINDOW in_order AS (PARTITION BY order_id ORDER BY seq)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY coalesce(order_updated_at, c.order_created_at) DESC NULLS LAST, seq DESC
)
