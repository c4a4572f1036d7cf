SELECT document_id, customer_id, c.tier AS old_tier, new_tier AS tier, TIMESTAMP '2024-07-02' AS updated_at
FROM customer_docs c JOIN latest_proposals USING (document_id)
WHERE new_tier IS DISTINCT FROM c.tier
