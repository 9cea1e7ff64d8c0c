SELECT count(*) AS n_series,
       avg(if(round(improvement_pct, 10) > 0, 1, 0)) AS series_win_rate,
       avg(mase_baseline) AS mean_mase_baseline,
       avg(mase_model) AS mean_mase_model,
       median(improvement_pct) AS median_series_improvement_pct
FROM $per_series_metrics
