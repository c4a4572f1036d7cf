SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT document_id) AS documents,
       [from_status, status] IN (['pending', 'processing'], ['processing', 'shipped'], ['shipped', 'delivered'])
           AS allowed
FROM (
    SELECT *, lag(status) OVER (PARTITION BY document_id ORDER BY seq) AS from_status
    FROM order_images WHERE status IS NOT NULL
)
WHERE from_status <> status
GROUP BY from_status, status
