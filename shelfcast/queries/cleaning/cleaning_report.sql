SELECT count(*) AS raw_rows,
       count(*) FILTER (is_cancellation) AS cancellations,
       count(*) FILTER (quantity < 0) AS negative_qty,
       count(*) FILTER (non_product) AS non_product_codes,
       count(*) FILTER (price <= 0) AS nonpositive_price,
       count(*) FILTER (is_demand AND is_copy) AS duplicates,
       count(*) FILTER (is_demand AND NOT is_copy AND customer_id IS NULL) AS missing_customer_kept,
       count(*) FILTER (is_demand AND NOT is_copy) AS clean_rows,
       missing_customer_kept / nullif(clean_rows, 0) AS missing_customer_share
FROM $numbered_copies
