-- Customer documents with defaults for absent fields; is_first marks the one that a lookup finds.
SELECT document_id, customer_id,
       if(list_contains(absent_fields, 'name'), 'Unknown', name) AS name,
       if(list_contains(absent_fields, 'tier'), 'Bronze', tier) AS tier,
       document_id = min(document_id) OVER (PARTITION BY customer_id) AS is_first
FROM customer_docs
