SELECT invoice, stock_code, description, quantity, invoice_ts,
       CASE WHEN NOT isnan(price) THEN price END AS price,
       customer_id, country
FROM invoice_lines
