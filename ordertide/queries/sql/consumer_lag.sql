WITH positions AS (
    SELECT group_id, topic, partition_id, arg_max(next_offset, commit_id) AS committed_offset
    FROM offset_commits GROUP BY ALL
)
SELECT group_id, topic, partition_id, committed_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER ((record_offset < committed_offset) IS NOT TRUE) AS pending_records,
       min(appended_at) FILTER ((record_offset < committed_offset) IS NOT TRUE) AS oldest_pending_at
FROM (SELECT DISTINCT group_id, topic FROM positions WHERE topic <> 'feed')
JOIN envelopes USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_id)
GROUP BY ALL
