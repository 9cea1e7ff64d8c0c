WITH daily AS (
    SELECT stock_code, country, invoice_ts::DATE AS sale_date, sum(quantity) AS quantity
    FROM $clean_transactions
    WHERE invoice_ts IS NOT NULL
    GROUP BY ALL
),
zeros AS (
    SELECT stock_code, country, unnest((SELECT list(sale_date) FROM $demand_calendar)) AS sale_date, 0 AS quantity
    FROM (SELECT DISTINCT stock_code, country FROM daily)
),
filled AS (
    SELECT stock_code, country, sum(quantity) AS units,
           abs(units - lag(units, 7) OVER (PARTITION BY stock_code, country ORDER BY sale_date)) AS miss,
           max(sale_date) OVER () - sale_date AS age
    FROM (FROM daily UNION ALL FROM zeros)
    GROUP BY stock_code, country, sale_date
)
SELECT stock_code, country,
       (sum(units) FILTER (age < 56))::BIGINT AS holdout_qty,
       avg(miss) FILTER (age < 56) AS mae,
       avg(miss) FILTER (age >= 56) AS scale,
       mae / nullif(scale, 0) AS mase
FROM filled
GROUP BY stock_code, country
