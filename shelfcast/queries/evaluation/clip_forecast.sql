SELECT stock_code, sale_date, forecast_id, issued_ts, greatest(pred_qty, 0) AS pred_model
FROM forecast_log
WHERE NOT isnan(pred_qty)
