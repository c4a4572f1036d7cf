SELECT processed_at::DATE AS day, count(*) AS orders, count(seconds) AS timed_orders,
       count(*) FILTER (seconds > 60) AS late_orders, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (
    SELECT *, date_diff('microsecond', coalesce(order_updated_at, order_created_at), processed_at) / 1e6 AS seconds
    FROM warehouse_orders
)
GROUP BY ALL
