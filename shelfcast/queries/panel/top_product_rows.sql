SELECT * FROM $clean_transactions WHERE stock_code IN (SELECT stock_code FROM $top_products)
