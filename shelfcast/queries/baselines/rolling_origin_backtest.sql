WITH folds AS (
    SELECT *, (age // 56 + 1)::INT AS fold, sale_date - (55 - age % 56)::INT AS test_start FROM $aged_features
),
scaled AS (
    SELECT *,
           avg(abs(quantity - lag_7)) OVER (
               PARTITION BY stock_code ORDER BY fold RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS scale
    FROM folds
),
errors AS (
    SELECT fold, test_start, stock_code, scale,
           unnest(['lag_1', 'lag_7', 'roll_mean_28']) AS method,
           abs(quantity - unnest([lag_1, lag_7, roll_mean_28])) AS miss
    FROM scaled
    WHERE fold <= 6 AND scale > 0 AND roll_mean_28 IS NOT NULL
),
per_product AS (
    SELECT fold, method, test_start, stock_code, count(*) AS n, sum(miss) AS missed, avg(miss / scale) AS mase
    FROM errors
    GROUP BY ALL
)
SELECT fold, method, test_start, sum(n)::BIGINT AS points, sum(missed) / sum(n) AS pooled_mae, avg(mase) AS mean_mase
FROM per_product
GROUP BY ALL
