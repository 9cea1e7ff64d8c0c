SELECT customer_id, invoice, invoice_ts, quantity * price AS revenue
FROM $demand_rows
WHERE customer_id IS NOT NULL
