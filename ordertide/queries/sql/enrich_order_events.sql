SELECT partition_id, record_offset, order_id, customer_id, customer_document_id, customer_name, customer_tier,
       cdc_operation, TIMESTAMP '2024-07-02' AS processed_at
FROM enriched_events WHERE source = 'orders-cdc' AND customers = 'stored'
