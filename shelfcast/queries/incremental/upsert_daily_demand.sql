SELECT stock_code, invoice_ts::DATE AS sale_date, sum(quantity)::BIGINT AS quantity, max(first_batch) AS last_batch
FROM $all_clean_lines
WHERE invoice_ts IS NOT NULL
GROUP BY ALL
