SELECT stock_code, count(*) AS points,
       avg(abs(y_true - pred_baseline)) AS mae_baseline,
       avg(abs(y_true - pred_model)) AS mae_model,
       mae_baseline / scale AS mase_baseline,
       mae_model / scale AS mase_model,
       100 * (mae_baseline - mae_model) / nullif(mae_baseline, 0) AS improvement_pct
FROM $scored_holdout
GROUP BY stock_code, scale
