SELECT round(median(zero_pct)::DECIMAL(30, 9), 1)::DOUBLE AS median_pct_zero_days,
       round(min(zero_pct)::DECIMAL(30, 9), 1)::DOUBLE AS min_pct_zero_days,
       round(max(zero_pct)::DECIMAL(30, 9), 1)::DOUBLE AS max_pct_zero_days
FROM $ranked_products
