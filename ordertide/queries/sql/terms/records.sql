-- Envelopes with the payload's field texts, its readable times and amount, and the order of arrival.
WITH spelling AS (
    SELECT '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS a_time,
           '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?' AS a_number
)
SELECT e.*,
       coalesce(json_type(data) = 'OBJECT' AND len(json_keys(data)) > 0, false) AS has_payload,
       json_keys(data) AS fields,
       data ->> 'order_id' AS order_id, data ->> 'customer_id' AS customer_id, data ->> 'status' AS status,
       data ->> 'name' AS name, data ->> 'tier' AS tier, data ->> 'amount' AS amount_text,
       data ->> 'created_at' AS created_text, data ->> 'updated_at' AS updated_text,
       if(regexp_full_match(amount_text, a_number), try_cast(amount_text AS DECIMAL(10, 2)), NULL) AS amount,
       if(regexp_full_match(created_text, a_time), try_cast(created_text AS TIMESTAMP), NULL) AS created_at,
       if(regexp_full_match(updated_text, a_time), try_cast(updated_text AS TIMESTAMP), NULL) AS updated_at,
       if(regexp_full_match(sent_text, a_time), try_cast(sent_text AS TIMESTAMP), NULL) AS sent_at,
       row_number() OVER (ORDER BY appended_at, partition_id, record_offset) AS arrival
FROM envelopes e, spelling
