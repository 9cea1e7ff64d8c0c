SELECT *,
       (sum(day_count) OVER ())::BIGINT AS total_days,
       stddev_samp(mean_qty) OVER () / nullif(avg(mean_qty) OVER (), 0) AS weekday_cv
FROM (
    SELECT (isodow(sale_date) - 1)::INT AS dayofweek, count(*) AS day_count, avg(quantity) AS mean_qty
    FROM $daily_total_demand
    GROUP BY ALL
)
