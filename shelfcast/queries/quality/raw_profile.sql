SELECT count(*) AS raw_rows, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts FROM invoice_lines
