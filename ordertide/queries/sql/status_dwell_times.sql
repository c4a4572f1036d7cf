SELECT week_start, status, count(seconds) AS stays, count(*) - count(seconds) AS unfinished,
       avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS p50_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(9 * count(seconds) + 9) // 10] AS p90_seconds,
       max(seconds) AS max_seconds
FROM (
    SELECT date_trunc('week', valid_from)::DATE AS week_start, status,
           date_diff('microsecond', valid_from, valid_to) / 1e6 AS seconds
    FROM order_status_history WHERE status IN ('pending', 'processing', 'shipped')
)
GROUP BY week_start, status
