SELECT change_id, topic, operation, document_id, collection, data_state,
       if(data_state = 'object', len(json_keys(data)), NULL)::INTEGER AS field_count,
       data ->> 'order_id' AS order_id, data ->> 'status' AS status,
       concat('{"operation":', to_json(operation), ',"timestamp":"2024-07-02T00:00:00","document_id":',
              to_json(document_id), ',"collection":"orders"', ',"data":' || data, '}') AS message
FROM captured_changes WHERE collection = 'orders'
