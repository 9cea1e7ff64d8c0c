SELECT * FROM $per_series_metrics
