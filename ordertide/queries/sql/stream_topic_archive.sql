SELECT topic, appended_at::DATE AS day, partition_id, count(*) AS records, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM envelopes WHERE topic <> 'feed'
GROUP BY ALL
