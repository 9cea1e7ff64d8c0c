WITH series AS $series_summary,
misses AS (
    SELECT *, isodow(sale_date) = 6 AS saturday,
           abs(y_true - pred_baseline) AS baseline_miss, abs(y_true - pred_model) AS model_miss
    FROM $scored_holdout
)
SELECT 56 AS test_days, min(sale_date) AS test_start, max(sale_date) AS test_end,
       count(DISTINCT stock_code) AS n_series, count(*) AS n_test_points,
       avg(baseline_miss) AS pooled_mae_baseline,
       avg(model_miss) AS pooled_mae_model,
       100 * (pooled_mae_baseline - pooled_mae_model) / nullif(pooled_mae_baseline, 0) AS pooled_improvement_pct,
       (SELECT s.median_series_improvement_pct FROM series s) AS median_series_improvement_pct,
       (SELECT s.series_win_rate FROM series s) AS series_win_rate,
       (SELECT s.mean_mase_baseline FROM series s) AS mean_mase_baseline,
       (SELECT s.mean_mase_model FROM series s) AS mean_mase_model,
       avg(y_true) FILTER (saturday) AS saturday_actual_mean,
       avg(pred_baseline) FILTER (saturday) AS saturday_pred_baseline_mean,
       avg(pred_model) FILTER (saturday) AS saturday_pred_model_mean,
       avg(baseline_miss) FILTER (saturday) AS saturday_mae_baseline,
       avg(model_miss) FILTER (saturday) AS saturday_mae_model,
       avg(baseline_miss) FILTER (NOT saturday) AS nonsat_mae_baseline,
       avg(model_miss) FILTER (NOT saturday) AS nonsat_mae_model
FROM misses
