WITH reads AS (
    SELECT unnest([1, 2]) AS run, topic, partition_id, record_offset, appended_at,
           if(appended_at < '2024-06-03', 1, 2) AS read_by
    FROM envelopes WHERE topic = 'orders-cdc'
), reached AS (
    SELECT *, max(record_offset + 1) FILTER (read_by <= run) OVER (PARTITION BY run, partition_id) AS committed_offset
    FROM reads
)
SELECT run, 'stream-loader' AS group_id, topic, partition_id, committed_offset,
       TIMESTAMP '2024-07-02' + to_hours(min(read_by - 1) FILTER (record_offset + 1 = committed_offset)) AS committed_at,
       max(record_offset) + 1 AS end_offset,
       count(*) FILTER ((record_offset < committed_offset) IS NOT TRUE) AS pending_records,
       min(appended_at) FILTER ((record_offset < committed_offset) IS NOT TRUE) AS oldest_pending_at,
       count(*) FILTER (read_by = run) AS records_read
FROM reached
GROUP BY ALL
