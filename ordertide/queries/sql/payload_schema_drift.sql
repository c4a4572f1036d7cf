SELECT topic, f.key AS field,
       CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(f.type) END AS json_type,
       count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       f.key IN ('_id', 'customer_id', 'created_at', 'updated_at')
           OR list_contains(if(topic = 'orders-cdc', ['order_id', 'amount', 'status'], ['name', 'tier']), f.key)
           AS expected
FROM (SELECT * FROM records WHERE topic <> 'feed' AND parse_fault IS NULL AND has_payload), json_each(data) f
GROUP BY ALL
