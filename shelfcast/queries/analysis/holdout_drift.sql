WITH shares AS (
    SELECT *,
           count(*) FILTER (age >= 56) OVER up_to / nullif(count(*) FILTER (age >= 56) OVER product, 0) AS train_share,
           count(*) FILTER (age < 56) OVER up_to / nullif(count(*) FILTER (age < 56) OVER product, 0) AS holdout_share
    FROM $aged_features
    WINDOW product AS (PARTITION BY stock_code), up_to AS (PARTITION BY stock_code ORDER BY quantity)
)
SELECT stock_code,
       avg(quantity) FILTER (age >= 56) AS train_mean,
       avg(quantity) FILTER (age < 56) AS holdout_mean,
       avg(quantity) FILTER (age - 364 BETWEEN 0 AND 55) AS last_year_mean,
       holdout_mean / nullif(train_mean, 0) AS ramp_ratio,
       holdout_mean / nullif(last_year_mean, 0) AS yoy_ratio,
       max(abs(train_share - holdout_share)) AS ks_distance
FROM shares
GROUP BY stock_code
