SELECT stock_code, sale_date, quantity, lag_7 AS pred_baseline FROM $feature_table
