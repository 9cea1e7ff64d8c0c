SELECT strftime(sale_date, '%A') AS weekday,
       (isodow(sale_date) - 1)::INT AS dayofweek,
       round(avg(quantity)::DECIMAL(30, 9), 2)::DOUBLE AS avg_qty,
       round(sum(quantity)::DECIMAL(30, 9))::DOUBLE AS total_qty,
       round((100 * count(*) FILTER (quantity = 0) / count(*))::DECIMAL(30, 9), 1)::DOUBLE AS pct_zero_days
FROM demand_panel
GROUP BY ALL
