SELECT change_id, topic, operation,
       if(wall_time < '2024-06-23', '2024-07-02T00:00:00', '2024-07-02T01:00:00.250000') AS captured_at,
       document_id, data_state, data ->> 'customer_id' AS customer_id
FROM captured_changes WHERE collection IN ('orders', 'customers')
