WITH dated AS (
    SELECT *, date_trunc('month', invoice_ts)::DATE AS month_start,
           unnest(['country_product', 'country', 'product', 'total']) AS grain
    FROM $demand_rows
    WHERE invoice_ts IS NOT NULL
)
SELECT month_start, grain,
       CASE WHEN contains(grain, 'country') THEN country END AS country,
       CASE WHEN contains(grain, 'product') THEN stock_code END AS stock_code,
       sum(quantity)::BIGINT AS quantity,
       round(sum(quantity * price::DECIMAL(18, 6)), 2)::DOUBLE AS revenue,
       count(DISTINCT invoice) AS orders
FROM dated
GROUP BY ALL
