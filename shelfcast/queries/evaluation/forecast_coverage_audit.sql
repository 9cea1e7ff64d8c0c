SELECT stock_code, sale_date, count(DISTINCT forecast_id) AS entries,
       CASE WHEN count(quantity) = 0 THEN 'no_actual'
            WHEN entries = 0 THEN 'no_forecast'
            WHEN count(*) FILTER (NOT isnan(pred_qty)) = 0 THEN 'unusable'
            WHEN max(issued_ts) FILTER (NOT isnan(pred_qty)) >= sale_date THEN 'issued_late' END AS problem
FROM (FROM demand_panel UNION ALL BY NAME FROM forecast_log)
WHERE sale_date - $split_cutoff BETWEEN 0 AND 55
GROUP BY stock_code, sale_date
HAVING problem IS NOT NULL
