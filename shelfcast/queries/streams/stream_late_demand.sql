SELECT invoice_ts::DATE AS sale_date,
       count(*) FILTER (delay <= 2) AS on_time_lines, sum(if(delay <= 2, quantity, 0))::BIGINT AS on_time_qty,
       count(*) FILTER (delay > 2) AS late_lines, sum(if(delay > 2, quantity, 0))::BIGINT AS late_qty,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, arrived_ts::DATE - invoice_ts::DATE AS delay FROM $demand_messages)
WHERE invoice_ts IS NOT NULL
GROUP BY ALL
