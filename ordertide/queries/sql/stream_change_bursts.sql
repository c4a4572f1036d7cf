WITH marked AS (
    SELECT *, coalesce(appended_at > lag(appended_at) OVER in_order + INTERVAL 30 MINUTES, true) AS starts
    FROM envelopes WHERE topic = 'feed' AND collection IS NOT NULL AND document_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY collection, document_id ORDER BY appended_at)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY collection, document_id ORDER BY appended_at) AS burst
    FROM marked
)
SELECT collection, document_id, min(appended_at) AS started_at, max(appended_at) AS ended_at, count(*) AS changes
FROM numbered
GROUP BY collection, document_id, burst HAVING count(*) > 1
