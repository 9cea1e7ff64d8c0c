SELECT * FROM demand_panel WHERE stock_code = (SELECT stock_code FROM $ranked_products WHERE place = 1)
