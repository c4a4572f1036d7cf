SELECT topic, partition_id, record_offset + 1 AS gap_start, lead(record_offset) OVER in_order - 1 AS gap_end,
       gap_end - record_offset AS missing, appended_at AS before_at, lead(appended_at) OVER in_order AS after_at
FROM envelopes WHERE topic <> 'feed'
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing > 0
