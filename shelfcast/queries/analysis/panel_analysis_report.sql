WITH ranked AS $ranked_products
SELECT panel_rows, products, first_day, last_day,
       (
           SELECT strftime(min(sale_date), '%A') FROM demand_panel
           GROUP BY isodow(sale_date) ORDER BY avg(quantity), isodow(sale_date) LIMIT 1
       ) AS quietest_weekday,
       (SELECT median(zero_pct) FROM ranked) AS median_pct_zero_days,
       (SELECT stock_code FROM ranked WHERE place = 1) AS leader_code,
       (SELECT max(100 * running / everything) FROM ranked WHERE place <= 10) AS top10_pct,
       (
           SELECT date_trunc('month', sale_date)::DATE AS month_start FROM demand_panel
           GROUP BY month_start ORDER BY sum(quantity) DESC, month_start LIMIT 1
       ) AS peak_month,
       (SELECT avg(quantity) FROM (FROM $leader_series ORDER BY sale_date DESC LIMIT 7)) AS leader_last_roll7,
       (
           SELECT stock_code FROM ranked WHERE mean > 0 AND deviation IS NOT NULL
           ORDER BY round(deviation / mean, 10) DESC, stock_code LIMIT 1
       ) AS most_volatile_code
FROM $panel_shape
