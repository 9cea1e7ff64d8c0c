WITH days AS (
    SELECT *, isodow(sale_date) = 6 OR sale_date IN (SELECT closed_date FROM shop_closures) AS is_closed
    FROM demand_panel
),
sourced AS (
    SELECT *, CASE WHEN NOT is_closed THEN max(sale_date) FILTER (NOT is_closed) OVER earlier END AS source_date
    FROM days
    WINDOW earlier AS (
        PARTITION BY stock_code, isodow(sale_date) ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT s.*, if(s.is_closed, 0, p.quantity) AS pred_qty
FROM sourced s LEFT JOIN demand_panel p ON p.stock_code = s.stock_code AND p.sale_date = s.source_date
