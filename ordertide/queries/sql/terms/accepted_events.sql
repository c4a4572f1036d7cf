SELECT * FROM checked_events WHERE source = 'orders-cdc' AND customers = 'stored' AND reason IS NULL
