SELECT stock_code, next_date, past[1] AS lag_1, past[7] AS lag_7, past[14] AS lag_14, past[28] AS lag_28,
       CASE WHEN len(past) >= 7 THEN list_avg(past[1:7]) END AS roll_mean_7,
       CASE WHEN len(past) >= 28 THEN list_avg(past[1:28]) END AS roll_mean_28
FROM (
    SELECT stock_code, max(sale_date) + 1 AS next_date, list(quantity ORDER BY sale_date DESC) AS past
    FROM demand_panel
    GROUP BY stock_code
)
