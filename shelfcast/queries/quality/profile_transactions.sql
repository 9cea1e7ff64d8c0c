WITH correlations AS $autocorrelation
SELECT count(*) AS raw_rows,
       avg(if(customer_id IS NULL, 1, 0)) AS missing_customer_share,
       avg(if(is_cancellation, 1, 0)) AS cancellation_share,
       avg(if(quantity < 0, 1, 0)) AS negative_qty_share,
       avg(if(non_product, 1, 0)) AS non_product_share,
       avg(if(is_copy, 1, 0)) AS duplicate_share,
       avg(if(is_demand, 1, 0)) AS demand_share,
       (SELECT median_zero_share FROM $intermittency WHERE grain = 'daily') AS median_zero_day_share,
       (SELECT c.autocorr_lag1 FROM correlations c) AS autocorr_lag1,
       (SELECT c.autocorr_lag7 FROM correlations c) AS autocorr_lag7,
       $weekday_strength AS weekday_cv
FROM $numbered_copies
