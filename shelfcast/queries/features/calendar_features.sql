SELECT stock_code, sale_date, quantity, dayofweek, is_saturday, weekofyear, month, is_december FROM $feature_table
