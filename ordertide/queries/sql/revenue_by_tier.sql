SELECT ['month_tier', 'month', 'tier', 'total'][grouping(month, customer_tier) + 1] AS level, month, customer_tier,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(amount) FILTER (status = 'delivered'), 0)::DECIMAL(20, 2) AS delivered_revenue
FROM (SELECT *, date_trunc('month', order_created_at)::DATE AS month FROM warehouse_orders)
GROUP BY CUBE (month, customer_tier)
