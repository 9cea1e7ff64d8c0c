WITH chosen AS (
    SELECT stock_code FROM $all_clean_lines GROUP BY stock_code ORDER BY sum(quantity) DESC, stock_code LIMIT 50
),
daily AS (
    SELECT stock_code, sale_date, quantity AS refreshed FROM $upsert_daily_demand JOIN chosen USING (stock_code)
),
zeros AS (
    SELECT stock_code, 0 AS refreshed,
           unnest((
               SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM daily
           ))::DATE AS sale_date
    FROM chosen
),
compared AS (
    SELECT stock_code, sale_date, sum(quantity) AS old_quantity, sum(refreshed)::DOUBLE AS new_quantity
    FROM (FROM $daily_panel UNION ALL BY NAME FROM daily UNION ALL BY NAME FROM zeros)
    GROUP BY ALL
)
SELECT stock_code, sale_date,
       CASE WHEN old_quantity IS NULL THEN 'insert' WHEN new_quantity IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       old_quantity, new_quantity
FROM compared
WHERE old_quantity IS DISTINCT FROM new_quantity
