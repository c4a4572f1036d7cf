-- Distinct feed changes with the JSON that their envelope carries as data; null where it has no data key.
SELECT DISTINCT change_id, wall_time, operation_type AS operation, ns.coll AS collection,
       ns.coll || '-cdc' AS topic, coalesce(document_key._id, '') AS document_id,
       CASE WHEN operation_type = 'delete' THEN 'null'
            WHEN operation_type NOT IN ('insert', 'update', 'replace') THEN NULL
            WHEN full_document IS NULL THEN '{}'
            WHEN try(json_type(full_document)) = 'OBJECT' THEN full_document
            ELSE 'null' END AS data,
       CASE WHEN data IS NULL THEN 'absent' WHEN data = 'null' THEN 'null' ELSE 'object' END AS data_state
FROM change_feed
