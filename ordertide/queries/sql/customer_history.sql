WITH turns AS (
    SELECT *, [customer_id, name_or_default, tier_or_default] AS state
    FROM document_changes WHERE topic = 'customers-cdc'
    WINDOW in_order AS (PARTITION BY document_id ORDER BY seq)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_order OR state IS DISTINCT FROM lag(state) OVER in_order
)
SELECT document_id, count(*) FILTER (NOT deleted) OVER in_order AS version, customer_id, name_or_default AS name,
       tier_or_default AS tier, captured_at AS valid_from, lead(captured_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY document_id ORDER BY seq)
QUALIFY NOT deleted
