SELECT stock_code, invoice_ts::DATE AS sale_date, sum(quantity)::BIGINT AS quantity, count(*) AS line_count
FROM $stream_clean_lines
WHERE invoice_ts IS NOT NULL
GROUP BY ALL
