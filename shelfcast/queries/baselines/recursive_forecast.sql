WITH RECURSIVE steps(stock_code, horizon, forecast_date, past) AS (
    SELECT stock_code, 0, max(sale_date), list_resize(list(quantity ORDER BY sale_date DESC), 28, 0)
    FROM demand_panel
    GROUP BY stock_code
    UNION ALL
    SELECT stock_code, horizon + 1, forecast_date + 1, list_prepend((past[7] + past[14] + past[28]) / 3, past)
    FROM steps
    WHERE horizon < 56
)
SELECT stock_code, horizon, forecast_date, past[1] AS pred_qty FROM steps WHERE horizon > 0
