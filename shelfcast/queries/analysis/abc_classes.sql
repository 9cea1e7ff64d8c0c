SELECT stock_code, total AS total_qty, place AS rnk, running / everything AS cum_share,
       CASE WHEN 100 * (running - total) < 80 * everything THEN 'A'
            WHEN 100 * (running - total) < 95 * everything THEN 'B'
            ELSE 'C' END AS abc_class
FROM $ranked_products
