WITH ranked AS (
    SELECT row_number() OVER (ORDER BY round(improvement_pct, 10) DESC NULLS LAST, stock_code) AS rnk,
           stock_code, mae_baseline, mae_model, improvement_pct
    FROM $per_series_metrics
)
SELECT 'best' AS side, * FROM ranked WHERE rnk <= 5
UNION ALL
SELECT 'worst', * FROM ranked WHERE rnk > (SELECT count(*) FROM ranked) - 3
