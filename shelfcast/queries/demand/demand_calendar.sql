SELECT unnest(generate_series(min(invoice_ts)::DATE, max(invoice_ts)::DATE, INTERVAL 1 DAY))::DATE AS sale_date
FROM $demand_rows
