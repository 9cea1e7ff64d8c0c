-- "age" counts days back from the panel's last one, so the holdout is age < 56.
SELECT *, max(sale_date) OVER () - sale_date AS age FROM $feature_table
