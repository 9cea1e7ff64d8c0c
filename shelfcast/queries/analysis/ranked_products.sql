SELECT stock_code,
       sum(quantity) AS total,
       avg(quantity) AS mean,
       stddev_samp(quantity) AS deviation,
       100 * count(*) FILTER (quantity = 0) / count(*) AS zero_pct,
       row_number() OVER by_size AS place,
       sum(sum(quantity)) OVER by_size AS running,
       nullif(sum(sum(quantity)) OVER (), 0) AS everything
FROM demand_panel
GROUP BY stock_code
WINDOW by_size AS (ORDER BY sum(quantity) DESC, stock_code)
