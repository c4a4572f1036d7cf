-- Each event with its customer: as stored, after the tier proposals, after shortening, and as of its arrival.
WITH stored AS (
    SELECT e.*, c.document_id AS customer_document_id,
           if(c.document_id IS NULL, 'Unknown', c.name) AS customer_name,
           if(c.document_id IS NULL, 'Bronze', c.tier) AS customer_tier
    FROM order_events e LEFT JOIN customer_entries c ON c.customer_id = e.customer_id AND c.is_first
), states AS (
    SELECT document_id, customer_id, if(list_contains(absent_fields, 'name'), 'Unknown', name) AS name,
           if(list_contains(absent_fields, 'tier'), 'Bronze', tier) AS tier,
           false AS deleted, 0 AS seq, '-infinity'::TIMESTAMP AS known_at
    FROM customer_dump
    UNION ALL
    SELECT document_id, customer_id, name_or_default, tier_or_default, deleted, seq, appended_at
    FROM document_changes WHERE topic = 'customers-cdc' AND captured_at >= '2024-05-20'
), periods AS (
    SELECT *, coalesce(min(known_at) OVER later_captured, 'infinity') AS outdated_at
    FROM states
    WINDOW later_captured AS (PARTITION BY document_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY NOT deleted
)
SELECT *, 'stored' AS customers FROM stored
UNION ALL BY NAME
SELECT s.* REPLACE (coalesce(p.new_tier, customer_tier) AS customer_tier), 'retiered' AS customers
FROM stored s LEFT JOIN latest_proposals p ON p.document_id = s.customer_document_id
UNION ALL BY NAME
SELECT * REPLACE (left(customer_name, 255) AS customer_name, left(customer_tier, 20) AS customer_tier),
       'shortened' AS customers
FROM stored
UNION ALL BY NAME
SELECT e.*, 'at_arrival' AS customers,
       if(s.document_id IS NULL, 'Unknown', s.name) AS customer_name,
       if(s.document_id IS NULL, 'Bronze', s.tier) AS customer_tier
FROM order_events e
LEFT JOIN periods s ON s.customer_id = e.customer_id AND s.known_at <= e.appended_at AND e.appended_at < s.outdated_at
WHERE e.source = 'orders-cdc'
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY s.document_id) = 1
