SELECT stock_code,
       round(mean::DECIMAL(30, 9), 2)::DOUBLE AS mean_qty,
       round(deviation::DECIMAL(30, 9), 2)::DOUBLE AS sd_qty,
       round((deviation / mean)::DECIMAL(30, 9), 2)::DOUBLE AS coef_var
FROM $ranked_products
WHERE mean > 0
ORDER BY coef_var DESC NULLS LAST, stock_code
LIMIT 10
