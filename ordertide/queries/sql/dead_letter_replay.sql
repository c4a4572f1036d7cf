SELECT stored.*, recovered_events
FROM loaded_tables
JOIN (
    SELECT order_id, count(*) AS recovered_events
    FROM checked_events
    WHERE source = 'orders-cdc' AND customers = 'shortened' AND reason IS NULL
      AND seq NOT IN (SELECT seq FROM accepted_events)
    GROUP BY ALL
) r ON r.order_id = stored.order_id
WHERE job = 'repaired'
