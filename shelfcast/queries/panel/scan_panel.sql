SELECT stock_code, sale_date, quantity FROM demand_panel
