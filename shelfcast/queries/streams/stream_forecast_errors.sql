SELECT sale_date, count(*) AS points, sum(quantity) AS actual_qty, sum(pred_model) AS forecast_qty,
       avg(abs(quantity - pred_model)) AS mae
FROM demand_panel JOIN $upsert_latest_forecasts USING (stock_code, sale_date)
GROUP BY sale_date
