SELECT if(sale_date < cutoff, 'train', 'test') AS side, cutoff,
       count(*) AS panel_rows, count(DISTINCT stock_code) AS products,
       min(sale_date) AS first_day, max(sale_date) AS last_day, sum(quantity) AS total_qty
FROM (SELECT *, $split_cutoff AS cutoff FROM demand_panel)
GROUP BY ALL
