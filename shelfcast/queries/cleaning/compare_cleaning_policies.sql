WITH product_lines AS (
    SELECT DISTINCT *, coalesce(starts_with(invoice, 'C'), false) AS cancelled
    FROM $scan_transactions
    WHERE regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]*')
), clean AS (
    SELECT * FROM $clean_transactions
), cap AS (
    SELECT min(quantity) AS most
    FROM (SELECT quantity FROM clean QUALIFY 100 * count(*) OVER (ORDER BY quantity) >= 99 * count(*) OVER ())
), kept AS (
    SELECT 'standard' AS policy, stock_code, invoice_ts::DATE AS day, quantity FROM clean
    UNION ALL SELECT 'net_cancellations', stock_code, invoice_ts::DATE, quantity FROM product_lines
              WHERE price > 0 AND if(cancelled, quantity < 0, quantity > 0)
    UNION ALL SELECT 'keep_adjustments', stock_code, invoice_ts::DATE, quantity FROM product_lines
              WHERE price > 0 AND NOT cancelled AND quantity IS NOT NULL
    UNION ALL SELECT 'keep_unpriced', stock_code, invoice_ts::DATE, quantity FROM product_lines
              WHERE quantity > 0 AND NOT cancelled
    UNION ALL SELECT 'keep_duplicates', stock_code, invoice_ts::DATE, quantity FROM $demand_rows
    UNION ALL SELECT 'drop_guests', stock_code, invoice_ts::DATE, quantity FROM clean WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'clip_outliers', stock_code, invoice_ts::DATE, least(quantity, (SELECT most FROM cap)) FROM clean
), chosen AS (
    SELECT policy, stock_code, min(day) AS first_day, max(day) AS last_day
    FROM kept
    GROUP BY policy, stock_code
    QUALIFY row_number() OVER (PARTITION BY policy ORDER BY sum(quantity) DESC, stock_code) <= 50
), calendar AS (
    SELECT policy, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT policy, min(first_day) AS first_day, max(last_day) AS last_day FROM chosen GROUP BY policy)
), panel AS (
    SELECT policy, stock_code, day, calendar.last_day - day < 56 AS held_out, coalesce(sum(quantity), 0)::DOUBLE AS qty
    FROM chosen JOIN calendar USING (policy) LEFT JOIN kept USING (policy, stock_code, day)
    GROUP BY ALL
), scored AS (
    SELECT *, avg(error) FILTER (NOT held_out) OVER (PARTITION BY policy, stock_code) AS scale
    FROM (SELECT *, abs(qty - lag(qty, 7) OVER (PARTITION BY policy, stock_code ORDER BY day)) AS error FROM panel)
    QUALIFY held_out AND scale > 0
)
SELECT name AS policy,
       (SELECT count(*) FROM kept WHERE policy = name) AS kept_rows,
       (SELECT count(*) FROM chosen
        WHERE policy = name AND stock_code IN (SELECT stock_code FROM chosen WHERE policy = 'standard')) AS shared_products,
       (SELECT coalesce(sum(qty), 0) FROM panel WHERE policy = name) AS panel_qty,
       (SELECT count(DISTINCT stock_code) FROM scored WHERE policy = name) AS n_series,
       (SELECT avg(error) FROM scored WHERE policy = name) AS pooled_mae,
       (SELECT avg(error / scale) FROM scored WHERE policy = name) AS mean_mase
FROM unnest(['standard', 'net_cancellations', 'keep_adjustments', 'keep_unpriced', 'keep_duplicates', 'drop_guests',
             'clip_outliers']) AS names(name)
