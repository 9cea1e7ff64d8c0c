WITH outcomes AS (
    SELECT stock_code, customer_id, coalesce(quantity, 0) AS units,
           CASE WHEN is_cancellation THEN 'cancelled' WHEN bad_quantity THEN 'nonpositive'
                WHEN bad_price THEN 'unpriced' WHEN is_copy THEN 'duplicate' ELSE 'clean' END AS outcome
    FROM $numbered_copies
    WHERE NOT non_product
)
SELECT stock_code,
       sum(units)::BIGINT AS raw_qty,
       sum(if(outcome = 'cancelled', units, 0))::BIGINT AS cancelled_qty,
       sum(if(outcome = 'nonpositive', units, 0))::BIGINT AS nonpositive_qty,
       sum(if(outcome = 'unpriced', units, 0))::BIGINT AS unpriced_qty,
       sum(if(outcome = 'duplicate', units, 0))::BIGINT AS duplicate_qty,
       sum(if(outcome = 'clean', units, 0))::BIGINT AS clean_qty,
       sum(if(outcome = 'clean' AND customer_id IS NULL, units, 0))::BIGINT AS guest_qty
FROM outcomes
GROUP BY stock_code
