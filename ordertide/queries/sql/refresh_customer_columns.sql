SELECT order_id, customer_id, old_name, left(name, 255) AS customer_name, old_tier, left(tier, 20) AS customer_tier,
       TIMESTAMP '2024-07-02' AS processed_at
FROM (
    SELECT order_id, w.customer_id, customer_name AS old_name, customer_tier AS old_tier,
           if(c.document_id IS NULL, 'Unknown', c.name) AS name, if(c.document_id IS NULL, 'Bronze', c.tier) AS tier
    FROM warehouse_orders w LEFT JOIN customer_entries c ON c.customer_id = w.customer_id AND c.is_first
)
WHERE (length(rtrim(name, ' ')) > 255 OR length(rtrim(tier, ' ')) > 20) IS NOT TRUE
  AND (left(name, 255) IS DISTINCT FROM old_name OR left(tier, 20) IS DISTINCT FROM old_tier)
