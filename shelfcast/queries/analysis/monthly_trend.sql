SELECT date_trunc('month', sale_date)::DATE AS month_start,
       round(sum(quantity)::DECIMAL(30, 9))::DOUBLE AS total_qty,
       round(avg(quantity)::DECIMAL(30, 9), 2)::DOUBLE AS avg_daily_qty
FROM demand_panel
GROUP BY ALL
