SELECT CASE WHEN isodow(sale_date) = 6 THEN 'saturday'
            WHEN sale_date IN (SELECT closed_date FROM shop_closures) THEN 'closure'
            ELSE 'open' END AS day_kind,
       count(*) AS points,
       avg(y_true) AS actual_mean, avg(pred_baseline) AS baseline_mean, avg(pred_model) AS model_mean,
       avg(abs(y_true - pred_baseline)) AS mae_baseline, avg(abs(y_true - pred_model)) AS mae_model
FROM $scored_holdout
GROUP BY day_kind
