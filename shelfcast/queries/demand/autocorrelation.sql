SELECT nullif(corr(quantity, day_before), 'NaN') AS autocorr_lag1,
       nullif(corr(quantity, week_before), 'NaN') AS autocorr_lag7
FROM (
    SELECT quantity,
           lag(quantity, 1) OVER (ORDER BY sale_date) AS day_before,
           lag(quantity, 7) OVER (ORDER BY sale_date) AS week_before
    FROM $daily_total_demand
)
