SELECT stock_code, sale_date, quantity, lag_1, lag_7, lag_14, lag_28 FROM $feature_table
