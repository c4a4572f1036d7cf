WITH states AS (
    SELECT list_position(['load 1', 'load 2', 'compaction'], job) AS after_load, stored
    FROM loaded_tables WHERE after_load IS NOT NULL
)
SELECT after_load, 'customer' AS lookup, stored.* FROM states WHERE stored.customer_id = 'CUSTOMER-1'
UNION ALL
SELECT after_load, 'processed', stored.* FROM states
WHERE stored.processed_at >= '2024-05-15' AND stored.processed_at < '2024-06-09'
