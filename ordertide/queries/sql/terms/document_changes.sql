-- Images and deletions of both topics; seq is their capture order.
SELECT *, coalesce(sent_at, appended_at) AS captured_at, operation = 'delete' AS deleted,
       if(list_contains(fields, 'name'), name, 'Unknown') AS name_or_default,
       if(list_contains(fields, 'tier'), tier, 'Bronze') AS tier_or_default,
       row_number() OVER (ORDER BY coalesce(sent_at, appended_at), arrival) AS seq
FROM records
WHERE topic <> 'feed' AND document_id <> ''
  AND (operation = 'delete' OR operation IN ('insert', 'update', 'replace') AND has_payload)
