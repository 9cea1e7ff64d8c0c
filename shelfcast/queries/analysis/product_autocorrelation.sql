SELECT stock_code, lag_days, count(earlier) AS pairs, nullif(corr(quantity, earlier), 'NaN') AS autocorr
FROM (
    SELECT stock_code, quantity,
           unnest([1, 7, 14, 28]) AS lag_days, unnest([lag_1, lag_7, lag_14, lag_28]) AS earlier
    FROM $feature_table
)
GROUP BY ALL
