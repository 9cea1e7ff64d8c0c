SELECT stock_code, sale_date, quantity,
       round(
           (avg(quantity) OVER (PARTITION BY stock_code ORDER BY sale_date ROWS 6 PRECEDING))::DECIMAL(30, 9), 2
       )::DOUBLE AS qty_roll7,
       place = 1 AS is_leader
FROM demand_panel JOIN $ranked_products USING (stock_code)
