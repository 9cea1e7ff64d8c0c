SELECT stock_code, sale_date, quantity, roll_mean_7, roll_mean_28 FROM $feature_table
