SELECT stock_code,
       unnest((
           SELECT generate_series(min(invoice_ts)::DATE, max(invoice_ts)::DATE, INTERVAL 1 DAY) FROM $top_product_rows
       ))::DATE AS sale_date
FROM $top_products
