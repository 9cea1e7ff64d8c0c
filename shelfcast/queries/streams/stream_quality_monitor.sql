SELECT arrived_ts::DATE AS arrival_date, count(*) AS messages,
       count(*) FILTER (starts_with(invoice, 'C')) AS cancellations,
       count(*) FILTER (quantity <= 0) AS nonpositive_qty,
       count(*) - count(*) FILTER (regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]*')) AS non_product_codes,
       count(*) FILTER (price <= 0) AS nonpositive_price,
       count(*) - count(customer_id) AS missing_customer,
       count(*) - count(invoice_ts) AS undated
FROM (SELECT DISTINCT * FROM invoice_arrivals)
GROUP BY ALL
