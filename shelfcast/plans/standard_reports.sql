-- Spark SQL over the views panel (stock_code, d, qty) and raw (Invoice, StockCode, ...).

-- The weekly pattern, Monday first.
SELECT date_format(d, 'EEEE') AS weekday,
       weekday(d) AS dayofweek,
       round(round(avg(qty), 8), 2) AS avg_qty,
       round(sum(qty)) AS total_qty,
       round(round(100D * count_if(qty = 0) / count(*), 7), 1) AS pct_zero_days
FROM panel
GROUP BY ALL
ORDER BY dayofweek;

-- The trend, earliest month first.
SELECT trunc(d, 'month') AS month_start, round(sum(qty)) AS total_qty, round(round(avg(qty), 8), 2) AS avg_daily_qty
FROM panel
GROUP BY ALL
ORDER BY month_start;

-- How many raw lines each cleaning rule touches.
SELECT count(*) AS raw_rows,
       count_if(startswith(Invoice, 'C')) AS cancellations,
       count_if(Quantity <= 0) AS nonpositive_qty,
       count(*) - count_if(StockCode RLIKE r'\A[0-9]{5}[A-Za-z]*\z') AS non_product_codes,
       count_if(Price <= 0) AS nonpositive_price,
       count(*) - count(CustomerID) AS missing_customer
FROM raw;

-- Each product's runs of days without a sale. Within a run, a day less its number among the dry days is constant.
WITH dry_days AS (
    SELECT stock_code, d, date_sub(d, row_number() OVER (PARTITION BY stock_code ORDER BY d)) AS spell
    FROM panel
    WHERE qty = 0
), dry_spells AS (
    SELECT stock_code, min(d) AS first_day, max(d) AS last_day, int(count(*)) AS days
    FROM dry_days
    GROUP BY stock_code, spell
)
SELECT stock_code,
       count(*) AS spells,
       max(days) AS longest_days,
       min_by(first_day, (-days, first_day)) AS longest_start,
       min_by(last_day, (-days, first_day)) AS longest_end
FROM dry_spells
GROUP BY stock_code
ORDER BY longest_days DESC, stock_code;
