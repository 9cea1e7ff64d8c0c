SELECT * EXCLUDE (bad_quantity, non_product, bad_price, is_demand) FROM $flagged_lines
