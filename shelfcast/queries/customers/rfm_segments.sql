SELECT r_score, f_score, count(*) AS customers,
       round(sum(spend), 2)::DOUBLE AS revenue,
       sum(spend)::DOUBLE / (sum(sum(spend)) OVER ())::DOUBLE AS revenue_share
FROM $scored_customers
GROUP BY r_score, f_score
