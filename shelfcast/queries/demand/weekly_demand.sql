SELECT stock_code, date_trunc('week', invoice_ts)::DATE AS week_start,
       sum(quantity)::BIGINT AS quantity, count(DISTINCT invoice_ts::DATE)::INT AS active_days
FROM $demand_rows
WHERE invoice_ts IS NOT NULL
GROUP BY ALL
