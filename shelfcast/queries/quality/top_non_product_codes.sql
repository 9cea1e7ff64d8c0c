SELECT stock_code, count(*) AS line_count,
       round(coalesce(sum(quantity * price::DECIMAL(18, 6)), 0), 2)::DOUBLE AS revenue
FROM $flagged_lines
WHERE non_product
GROUP BY stock_code
ORDER BY line_count DESC, stock_code NULLS FIRST
LIMIT 15
