WITH errors AS (
    SELECT stock_code, age, abs(quantity - lag_7) AS baseline_miss,
           unnest(range(6)) AS preference,
           unnest(['lag_1', 'lag_7', 'lag_14', 'lag_28', 'roll_mean_7', 'roll_mean_28']) AS method,
           abs(quantity - unnest([lag_1, lag_7, lag_14, lag_28, roll_mean_7, roll_mean_28])) AS miss
    FROM $aged_features
    WHERE age < 112 AND lag_28 IS NOT NULL
)
SELECT stock_code, method,
       avg(miss) FILTER (age >= 56) AS validation_mae,
       avg(miss) FILTER (age < 56) AS holdout_mae,
       avg(baseline_miss) FILTER (age < 56) AS baseline_mae
FROM errors
GROUP BY stock_code, method, preference
HAVING validation_mae IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY round(validation_mae, 6), preference) = 1
