SELECT *,
       row_number() OVER (
           PARTITION BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
       ) > 1 AS is_copy
FROM $flagged_lines
