SELECT stock_code, sale_date, coalesce(quantity, 0)::DOUBLE AS quantity
FROM $product_calendar LEFT JOIN $daily_demand USING (stock_code, sale_date)
