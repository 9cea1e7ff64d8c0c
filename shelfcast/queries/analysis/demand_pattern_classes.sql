SELECT stock_code,
       count(*) FILTER (quantity > 0) AS selling_days,
       count(*) / nullif(selling_days, 0) AS mean_interval,
       var_samp(quantity) FILTER (quantity > 0) / pow(avg(quantity) FILTER (quantity > 0), 2) AS size_cv2,
       CASE WHEN selling_days < 2 THEN 'too_few'
            WHEN mean_interval < 1.32 THEN if(round(size_cv2, 10) < 0.49, 'smooth', 'erratic')
            ELSE if(round(size_cv2, 10) < 0.49, 'intermittent', 'lumpy') END AS demand_pattern
FROM demand_panel
GROUP BY stock_code
