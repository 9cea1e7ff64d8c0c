-- The recursion written out: a sale weighs 0.1 * 0.9 ^ (later sales), and the first one 0.9 ^ (later sales).
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_date) AS place FROM $aged_features
),
sales AS (
    SELECT stock_code, quantity, place - lag(place, 1, 0) OVER timeline AS gap,
           if(row_number() OVER timeline = 1, 1, 0.1)
               * pow(0.9, count(*) OVER (PARTITION BY stock_code) - row_number() OVER timeline) AS weight
    FROM numbered
    WHERE age >= 56 AND quantity > 0
    WINDOW timeline AS (PARTITION BY stock_code ORDER BY sale_date)
),
smoothed AS (
    SELECT stock_code, sum(weight * quantity) AS demand_size, sum(weight * gap) AS demand_interval
    FROM sales
    GROUP BY stock_code
)
SELECT stock_code, demand_size, demand_interval,
       coalesce(demand_size / demand_interval, 0) AS pred_qty,
       avg(abs(quantity - coalesce(demand_size / demand_interval, 0))) FILTER (age < 56) AS holdout_mae
FROM numbered LEFT JOIN smoothed USING (stock_code)
GROUP BY stock_code, demand_size, demand_interval
