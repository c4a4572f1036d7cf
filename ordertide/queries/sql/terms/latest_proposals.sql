SELECT document_id, new_tier
FROM tier_proposals
WHERE document_id IS NOT NULL AND new_tier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY proposed_at DESC, proposal_id DESC) = 1
