WITH states AS (
    SELECT status, amount, since, lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY order_id ORDER BY seq) AS until
    FROM (
        SELECT order_id, status, amount, 0 AS seq, DATE '0001-01-01' AS since FROM warehouse_orders
        UNION ALL
        SELECT order_id, status, amount, seq, appended_at::DATE FROM accepted_events
    )
), calendar AS (
    SELECT DATE '2024-05-20' + n::INTEGER AS day, unnest(['pending', 'processing', 'shipped']) AS status
    FROM range(28) t(n)
)
SELECT day, c.status, count(s.status) AS orders, coalesce(sum(s.amount), 0)::DECIMAL(20, 2) AS amount
FROM calendar c LEFT JOIN states s ON s.status = c.status AND since <= day AND day < until
GROUP BY ALL
