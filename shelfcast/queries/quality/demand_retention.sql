SELECT count(*) FILTER (is_demand) AS demand_rows,
       avg(if(is_demand, 1, 0)) AS demand_share,
       count(DISTINCT stock_code) FILTER (is_demand) AS demand_products
FROM $flagged_lines
