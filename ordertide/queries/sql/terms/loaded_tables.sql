-- The warehouse after each kind of load: the rows that it starts with (seq 0), then its events in order.
WITH valid AS (
    SELECT * FROM checked_events WHERE reason IS NULL
), positions AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits WHERE group_id = 'warehouse-loader' AND topic = 'orders-cdc' GROUP BY ALL
), writes AS (
    SELECT unnest(['stream', 'resume', 'bounded', 'live', 'compaction', 'as_of', 'two_topics', 'load 1', 'load 2'])
               AS job,
           0 AS seq, *
    FROM warehouse_orders
    UNION ALL BY NAME
    SELECT unnest(['stream', 'rebuild']) AS job, * FROM accepted_events
    UNION ALL BY NAME
    SELECT 'resume' AS job,
           e.* REPLACE (if(record_offset < next_offset, seq, seq + 1e15::BIGINT) AS seq,
                        processed_at + to_hours(if(record_offset < next_offset, 0, 1)) AS processed_at)
    FROM accepted_events e LEFT JOIN positions USING (partition_id)
    UNION ALL BY NAME
    SELECT 'bounded' AS job, * FROM accepted_events
    WHERE seq IN (SELECT arrival FROM records WHERE topic = 'orders-cdc' ORDER BY arrival LIMIT 20)
    UNION ALL BY NAME
    SELECT 'live' AS job, * FROM valid
    WHERE source = 'orders-cdc' AND customers = if(appended_at < '2024-06-03', 'stored', 'retiered')
    UNION ALL BY NAME
    SELECT unnest(['compaction', 'load 2', 'load 1']
                  [:1 + (appended_at < '2024-06-09')::INT + (appended_at < '2024-05-30')::INT]) AS job,
           * REPLACE (CASE WHEN appended_at < '2024-05-30' THEN TIMESTAMP '2024-05-30'
                           WHEN appended_at < '2024-06-09' THEN TIMESTAMP '2024-06-09'
                           ELSE processed_at END AS processed_at)
    FROM accepted_events
    UNION ALL BY NAME
    SELECT 'as_of' AS job, * REPLACE (appended_at AS processed_at) FROM accepted_events
    WHERE appended_at < '2024-06-03'
    UNION ALL BY NAME
    SELECT 'two_topics' AS job, * FROM valid WHERE customers = 'at_arrival'
    UNION ALL BY NAME
    SELECT 'repaired' AS job, * FROM valid WHERE source = 'orders-cdc' AND customers = 'shortened'
    UNION ALL BY NAME
    SELECT source AS job, * FROM valid WHERE source IN ('feed', 'snapshot') AND customers = 'stored'
)
SELECT job, seq > 0 AS written, data,
       struct_pack(order_id, customer_id := first_value(customer_id) OVER in_order, customer_name, customer_tier,
                   amount, status, order_created_at := first_value(order_created_at) OVER in_order,
                   order_updated_at, processed_at, cdc_operation) AS stored
FROM writes
WINDOW in_order AS (PARTITION BY job, order_id ORDER BY seq)
QUALIFY lead(seq) OVER in_order IS NULL
