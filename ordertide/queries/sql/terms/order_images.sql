SELECT * FROM document_changes WHERE topic = 'orders-cdc' AND NOT deleted
