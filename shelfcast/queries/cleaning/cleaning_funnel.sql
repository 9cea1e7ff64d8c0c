SELECT count(*) AS raw_rows,
       count(*) FILTER (is_cancellation) AS cancellations,
       count(*) FILTER (quantity <= 0) AS nonpositive_qty,
       count(*) FILTER (non_product) AS non_product_codes,
       count(*) FILTER (price <= 0) AS nonpositive_price,
       count(*) - count(customer_id) AS missing_customer
FROM $flagged_lines
