WITH days AS (
    SELECT sale_date, count(stock_code) AS demand_lines, count(DISTINCT stock_code) AS products
    FROM $demand_calendar LEFT JOIN $demand_rows ON invoice_ts::DATE = sale_date
    GROUP BY sale_date
)
SELECT *,
       CASE WHEN isodow(sale_date) = 6 OR sale_date IN (SELECT closed_date FROM shop_closures)
            THEN if(demand_lines = 0, 'closed', 'traded_while_closed')
            ELSE if(demand_lines = 0, 'silent', 'open') END AS status
FROM days
