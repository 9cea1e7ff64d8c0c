SELECT stock_code,
       count(*) FILTER (age >= 56) AS train_rows,
       avg(abs(quantity - lag_7)) FILTER (age >= 56) AS scale,
       coalesce(scale > 0, false) AS is_scorable
FROM $aged_features
GROUP BY stock_code
