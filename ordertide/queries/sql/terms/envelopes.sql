-- Each distinct topic record with its envelope. Feed changes follow in the same shape, as topic 'feed'.
WITH topic_rows AS (
    SELECT * REPLACE ('orders-cdc' AS topic) FROM order_topic
    UNION ALL
    SELECT * REPLACE ('customers-cdc' AS topic) FROM customer_topic
), texts AS (
    SELECT topic, partition_id, record_offset, appended_at, msg_value, count(*) AS copies,
           try(decode(msg_value)) AS text
    FROM topic_rows
    GROUP BY ALL
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS body FROM texts
)
SELECT topic, partition_id, record_offset, appended_at, msg_value, copies,
       CASE WHEN text IS NULL THEN 'bad_encoding'
            WHEN body IS NULL THEN 'bad_json'
            WHEN NOT list_contains(json_keys(body), 'operation') THEN 'no_operation' END AS parse_fault,
       body ->> 'operation' AS operation, body ->> 'timestamp' AS sent_text,
       body ->> 'document_id' AS document_id, body ->> 'collection' AS collection, body -> 'data' AS data
FROM objects
UNION ALL BY NAME
SELECT DISTINCT 'feed' AS topic, 0 AS partition_id, change_id AS record_offset, wall_time AS appended_at,
       operation_type AS operation, document_key._id AS document_id, ns.coll AS collection,
       try_cast(full_document AS JSON) AS data
FROM change_feed
