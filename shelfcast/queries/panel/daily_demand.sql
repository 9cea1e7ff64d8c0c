SELECT stock_code, invoice_ts::DATE AS sale_date, sum(quantity)::BIGINT AS quantity
FROM $clean_transactions
WHERE invoice_ts IS NOT NULL
GROUP BY ALL
