SELECT invoice, stock_code, quantity, price, invoice_ts,
       count(*) AS copies,
       count(*) FILTER (NOT is_copy) AS variants,
       quantity * (copies - variants) AS removed_qty,
       quantity * (variants - 1) AS suspect_qty
FROM $numbered_copies
WHERE is_demand
GROUP BY invoice, stock_code, quantity, price, invoice_ts
HAVING copies > 1
