SELECT * EXCLUDE (absent_fields) FROM order_docs WHERE status IN ('pending', 'processing', 'shipped')
