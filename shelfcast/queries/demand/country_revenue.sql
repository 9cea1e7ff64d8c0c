SELECT country,
       round(round(sum(quantity * price::DECIMAL(18, 6)), 2))::DOUBLE AS revenue,
       count(DISTINCT invoice) AS orders
FROM $demand_rows
GROUP BY country
ORDER BY revenue DESC, country NULLS FIRST
LIMIT 15
