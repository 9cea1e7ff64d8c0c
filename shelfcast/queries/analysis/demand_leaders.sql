SELECT stock_code,
       round(total::DECIMAL(30, 9))::DOUBLE AS total_qty,
       round(mean::DECIMAL(30, 9), 2)::DOUBLE AS avg_daily_qty
FROM $ranked_products
ORDER BY total_qty DESC, stock_code
LIMIT 10
