WITH in_periods AS (
    SELECT * RENAME (non_product AS is_other),
           quantity * price AS revenue,
           unnest([coalesce(strftime(invoice_ts, '%Y-%m'), 'undated'), 'all']) AS period
    FROM $numbered_copies
)
SELECT period, count(*) AS raw_rows, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       count(*) - count(customer_id) AS missing_customer,
       count(*) FILTER (is_cancellation) AS cancelled,
       count(*) FILTER (quantity < 0) AS negative_qty,
       count(*) FILTER (is_cancellation AND quantity < 0) AS cancelled_negative,
       count(*) FILTER (price = 0) AS zero_price,
       count(*) FILTER (price < 0) AS negative_price,
       count(*) FILTER (is_other) AS non_product,
       count(*) FILTER (is_copy) AS duplicate_rows,
       count(*) FILTER (is_demand) AS demand_rows,
       count(DISTINCT [stock_code]) FILTER (is_other) AS non_product_codes,
       count(DISTINCT stock_code) FILTER (is_demand) AS demand_products,
       demand_rows / raw_rows AS demand_share,
       sum(if(is_other, revenue, 0)) FILTER (revenue > 0)
           / sum(revenue) FILTER (revenue > 0) AS non_product_revenue_share
FROM in_periods
GROUP BY period
