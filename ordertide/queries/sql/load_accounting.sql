SELECT r.appended_at::DATE AS day, partition_id, count(*) AS records, sum(copies - 1)::BIGINT AS repeated_rows,
       count(a.seq) AS accepted, count(j.reason) AS rejected,
       count(*) FILTER (parse_fault IS NULL AND coalesce(operation, '') NOT IN ('insert', 'update')) AS other_operation,
       count(*) FILTER (operation IN ('insert', 'update') AND NOT has_payload AND j.reason IS NULL) AS empty_payload,
       coalesce(sum(a.amount), 0)::DECIMAL(20, 2) AS accepted_amount
FROM records r
LEFT JOIN accepted_events a USING (partition_id, record_offset)
LEFT JOIN rejected_records j USING (partition_id, record_offset)
WHERE topic = 'orders-cdc'
GROUP BY ALL
