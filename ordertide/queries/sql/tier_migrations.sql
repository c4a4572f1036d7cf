SELECT date_trunc('week', captured_at)::DATE AS week_start, from_tier, tier AS to_tier, count(*) AS moves,
       count(DISTINCT document_id) AS documents,
       CASE WHEN rise > 0 THEN 'up' WHEN rise < 0 THEN 'down' ELSE 'other' END AS direction
FROM (
    SELECT *, list_position(['Bronze', 'Silver', 'Gold', 'Diamond'], tier) AS height,
           lag(tier) OVER in_order AS from_tier, height - lag(height) OVER in_order AS rise
    FROM document_changes WHERE topic = 'customers-cdc' AND NOT deleted AND tier IS NOT NULL
    WINDOW in_order AS (PARTITION BY document_id ORDER BY seq)
)
WHERE from_tier <> tier
GROUP BY ALL
