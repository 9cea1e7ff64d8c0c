SELECT sale_date, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM $demand_calendar LEFT JOIN $demand_rows ON invoice_ts::DATE = sale_date
GROUP BY sale_date
