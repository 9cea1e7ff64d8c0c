SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
FROM $flagged_lines
WHERE is_demand
