SELECT c.*, filled_rows
FROM (VALUES
    ('order_id', 1, 'string', 50, true, true),
    ('customer_id', 2, 'string', 50, true, false),
    ('customer_name', 3, 'string', 255, false, false),
    ('customer_tier', 4, 'string', 20, false, false),
    ('amount', 5, 'decimal(10,2)', NULL, true, false),
    ('status', 6, 'string', 20, true, false),
    ('order_created_at', 7, 'timestamp_ntz', NULL, false, false),
    ('order_updated_at', 8, 'timestamp_ntz', NULL, false, false),
    ('processed_at', 9, 'timestamp_ntz', NULL, false, false),
    ('cdc_operation', 10, 'string', 20, false, false)
) c(column_name, position, data_type, width, required, is_key)
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM warehouse_orders) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
) USING (column_name)
