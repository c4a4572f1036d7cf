SELECT document_id, customer_id, name_or_default AS name, tier_or_default AS tier, captured_at
FROM last_changes WHERE topic = 'customers-cdc' AND NOT deleted
