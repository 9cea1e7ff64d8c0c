SELECT count(*) AS panel_rows, count(DISTINCT stock_code) AS products,
       min(sale_date) AS first_day, max(sale_date) AS last_day, count(DISTINCT sale_date) AS calendar_days,
       panel_rows = products * coalesce(last_day - first_day + 1, 0)
           AND panel_rows = count(DISTINCT (stock_code, sale_date)) AS is_complete
FROM demand_panel
