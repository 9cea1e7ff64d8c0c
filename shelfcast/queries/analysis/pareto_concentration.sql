SELECT place::INT AS rnk, stock_code, round(total::DECIMAL(30, 9))::DOUBLE AS total_qty,
       round((100 * running / everything)::DECIMAL(30, 9), 1)::DOUBLE AS cum_pct_of_demand
FROM $ranked_products
WHERE place <= 10
