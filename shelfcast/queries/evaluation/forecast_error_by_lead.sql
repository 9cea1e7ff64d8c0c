SELECT (sale_date - issued_ts::DATE)::INT AS lead_days, count(*) AS points,
       avg(quantity) AS actual_mean, avg(pred_model) AS forecast_mean, avg(abs(quantity - pred_model)) AS mae
FROM (SELECT DISTINCT * FROM $clip_forecast) JOIN demand_panel USING (stock_code, sale_date)
GROUP BY ALL
