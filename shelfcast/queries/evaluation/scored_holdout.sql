SELECT stock_code, sale_date, quantity AS y_true, pred_baseline, pred_model, scale
FROM $seasonal_naive_forecast
JOIN $upsert_latest_forecasts USING (stock_code, sale_date)
JOIN $seasonal_scale USING (stock_code)
WHERE sale_date >= $split_cutoff AND pred_baseline IS NOT NULL AND is_scorable
