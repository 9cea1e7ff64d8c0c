WITH measures AS (
    SELECT customer_id,
           (DATE '2011-12-10' - max(invoice_ts)::DATE)::INT AS recency_days,
           count(DISTINCT invoice) AS frequency,
           sum(quantity * price::DECIMAL(18, 6)) AS spend,
           round(spend, 2)::DOUBLE AS monetary
    FROM $demand_rows
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id))::INT AS r_score,
       (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
       (ntile(5) OVER (ORDER BY monetary, customer_id))::INT AS m_score
FROM measures
