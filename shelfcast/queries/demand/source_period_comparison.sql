WITH totals AS (
    SELECT stock_code,
           sum(if(invoice_ts < TIMESTAMP '2010-12-01', quantity, 0))::BIGINT AS first_qty,
           sum(quantity)::BIGINT - first_qty AS second_qty
    FROM $clean_transactions
    GROUP BY stock_code
)
SELECT *,
       100 * (second_qty - first_qty) / nullif(first_qty, 0) AS growth_pct,
       CASE WHEN first_qty > 0 THEN row_number() OVER (ORDER BY first_qty DESC, stock_code) END AS first_rank,
       CASE WHEN second_qty > 0 THEN row_number() OVER (ORDER BY second_qty DESC, stock_code) END AS second_rank
FROM totals
