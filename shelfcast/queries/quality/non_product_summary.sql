SELECT avg(if(non_product, 1, 0)) AS non_product_share,
       count(DISTINCT [stock_code]) FILTER (non_product) AS non_product_codes,
       sum(if(non_product, quantity * price, 0)) FILTER (quantity * price > 0)
           / sum(quantity * price) FILTER (quantity * price > 0) AS non_product_revenue_share
FROM $flagged_lines
