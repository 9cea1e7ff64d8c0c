WITH demand AS $demand_rows,
calendar AS $demand_calendar,
chosen AS (
    SELECT count(DISTINCT invoice_ts::DATE) AS active_days,
           count(DISTINCT date_trunc('week', invoice_ts)) AS active_weeks
    FROM demand
    GROUP BY stock_code
    ORDER BY sum(quantity) DESC, stock_code
    LIMIT 50
),
grains AS (
    SELECT unnest(['daily', 'weekly']) AS grain,
           unnest([count(*), count(DISTINCT date_trunc('week', sale_date))]) AS periods
    FROM calendar
),
activity AS (
    SELECT unnest(['daily', 'weekly']) AS grain, unnest([active_days, active_weeks]) AS active FROM chosen
)
SELECT grain, periods,
       avg(1 - active / nullif(periods, 0)) AS mean_zero_share,
       median(1 - active / nullif(periods, 0)) AS median_zero_share
FROM grains LEFT JOIN activity USING (grain)
GROUP BY ALL
