SELECT * EXCLUDE (is_cancellation, bad_quantity, non_product, bad_price, is_demand), NOT non_product AS is_product
FROM $flagged_lines
