-- Each document's last image or deletion in capture order.
SELECT * FROM document_changes QUALIFY seq = max(seq) OVER (PARTITION BY topic, document_id)
