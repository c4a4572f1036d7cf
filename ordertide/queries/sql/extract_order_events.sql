SELECT partition_id, record_offset, cdc_operation, order_id, customer_id, amount, status, order_created_at,
       order_updated_at, defaulted, unreadable
FROM order_events WHERE source = 'orders-cdc'
