WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT order_id, customer_id FROM warehouse_orders
        UNION SELECT order_id, customer_id FROM order_docs
        UNION SELECT order_id, customer_id FROM order_images
    ) WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other FROM pairs a JOIN pairs b USING (order_id)
), reached AS (
    SELECT customer_id, customer_id AS start FROM links GROUP BY ALL HAVING min(other) = customer_id
    UNION
    SELECT other, start FROM reached JOIN links USING (customer_id) WHERE start < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(start) AS group_id FROM reached GROUP BY ALL)
