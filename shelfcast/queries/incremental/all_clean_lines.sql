-- The clean lines of history and arrivals together, with the batch that brought each first; null for history.
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       CASE WHEN count(batch_no) = count(*) THEN min(batch_no) END AS first_batch
FROM (FROM $demand_rows UNION ALL BY NAME FROM $demand_arrivals)
GROUP BY ALL
