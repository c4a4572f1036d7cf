SELECT time_bucket(INTERVAL 15 MINUTES, wall_time) - to_minutes(15 * n) AS window_start,
       coalesce(ns.coll, '') AS collection, operation_type AS operation, count(*) AS changes,
       coalesce(sum(strlen(full_document)), 0)::BIGINT AS document_bytes
FROM (SELECT DISTINCT * FROM change_feed), range(4) t(n)
GROUP BY ALL
