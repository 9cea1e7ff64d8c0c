WITH daily AS $daily_demand,
grid AS (
    SELECT stock_code,
           unnest((
               SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM daily
           ))::DATE AS sale_date
    FROM (SELECT DISTINCT stock_code FROM $demand_rows)
)
SELECT stock_code, sale_date, coalesce(quantity, 0)::DOUBLE AS quantity
FROM grid LEFT JOIN daily USING (stock_code, sale_date)
