WITH steps AS (SELECT * FROM records WHERE topic = 'feed' AND collection = 'orders' AND document_id IS NOT NULL)
SELECT p.record_offset AS change_id, p.document_id, p.appended_at AS placed_at, min(d.appended_at) AS delivered_at,
       count(d.appended_at) > 0 AS on_time
FROM steps p
LEFT JOIN (SELECT * FROM steps WHERE operation IN ('update', 'replace') AND status = 'delivered') d
    ON d.document_id = p.document_id AND d.appended_at BETWEEN p.appended_at AND p.appended_at + INTERVAL 120 HOURS
WHERE p.operation = 'insert'
GROUP BY ALL
