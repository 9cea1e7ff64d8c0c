SELECT stock_code, end_date, sum(units)::BIGINT AS quantity, sum(units) / 7 AS mean_qty
FROM (
    SELECT stock_code, quantity AS units, invoice_ts::DATE + unnest(range(7))::INT AS end_date
    FROM $demand_messages
    WHERE invoice_ts IS NOT NULL
)
GROUP BY ALL
