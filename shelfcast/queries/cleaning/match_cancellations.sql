WITH returned AS (
    SELECT customer_id, stock_code, invoice_ts AS cancel_ts, -sum(quantity)::BIGINT AS returned_qty
    FROM $flagged_lines
    WHERE is_cancellation AND NOT non_product AND quantity < 0 AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL
    GROUP BY ALL
),
sold AS (
    SELECT customer_id, stock_code, invoice_ts AS sale_ts, sum(quantity)::BIGINT AS sold_qty
    FROM $demand_rows
    GROUP BY ALL
)
SELECT r.*, sale_ts, sold_qty, (cancel_ts::DATE - sale_ts::DATE)::INT AS days_between
FROM returned r
LEFT JOIN sold s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND sale_ts <= cancel_ts
QUALIFY row_number() OVER (PARTITION BY r.customer_id, r.stock_code, cancel_ts ORDER BY sale_ts DESC) = 1
