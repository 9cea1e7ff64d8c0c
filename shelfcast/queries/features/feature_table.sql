SELECT stock_code, sale_date, quantity,
       (isodow(sale_date) - 1)::INT AS dayofweek,
       (isodow(sale_date) = 6)::INT AS is_saturday,
       weekofyear(sale_date)::INT AS weekofyear,
       month(sale_date)::INT AS month,
       (month(sale_date) = 12)::INT AS is_december,
       lag(quantity, 1) OVER timeline AS lag_1,
       lag(quantity, 7) OVER timeline AS lag_7,
       lag(quantity, 14) OVER timeline AS lag_14,
       lag(quantity, 28) OVER timeline AS lag_28,
       CASE WHEN row_number() OVER timeline > 7
            THEN avg(quantity) OVER (timeline ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_mean_7,
       CASE WHEN row_number() OVER timeline > 28
            THEN avg(quantity) OVER (timeline ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS roll_mean_28
FROM demand_panel
WINDOW timeline AS (PARTITION BY stock_code ORDER BY sale_date)
