WITH numbers AS (
    SELECT DISTINCT try_cast(digits AS BIGINT) AS number
    FROM (SELECT trim(split_part(order_id, '-', 2), ' ') AS digits FROM warehouse_orders)
    WHERE regexp_full_match(digits, '[0-9]{1,18}')
)
SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end, gap_end - number AS missing
FROM numbers QUALIFY missing > 0
