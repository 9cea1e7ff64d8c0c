SELECT stock_code, mase_baseline, mase_model FROM $per_series_metrics
