SELECT max(number) AS highest_number, coalesce(max(number) + 1, 100000) AS next_number,
       count(*) - count(number) AS unnumbered_documents
FROM (
    SELECT trim(split_part(order_id, '-', 2), ' ') AS digits,
           if(regexp_full_match(digits, '[0-9]{1,18}'), try_cast(digits AS BIGINT), NULL) AS number
    FROM order_docs
)
