SELECT count(*) AS points,
       avg(abs(y_true - pred_baseline)) AS mae_baseline,
       avg(abs(y_true - pred_model)) AS mae_model
FROM $scored_holdout
