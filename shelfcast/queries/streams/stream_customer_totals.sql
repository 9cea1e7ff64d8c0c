SELECT customer_id, max(invoice_ts) AS last_purchase_ts, count(DISTINCT invoice) AS frequency,
       round(sum(quantity * price::DECIMAL(18, 6)), 2)::DOUBLE AS monetary
FROM $all_clean_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
