WITH marked AS (
    SELECT *, lag(sale_date) OVER (PARTITION BY stock_code ORDER BY sale_date) IS DISTINCT FROM sale_date - 1 AS opens
    FROM demand_panel
    WHERE quantity = 0
), spells AS (
    SELECT stock_code, min(sale_date) AS longest_start, max(sale_date) AS longest_end, count(*)::INTEGER AS longest_days
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY stock_code ORDER BY sale_date) AS spell FROM marked)
    GROUP BY stock_code, spell
), longest AS (
    SELECT stock_code, count(*) OVER (PARTITION BY stock_code) AS spells, longest_days, longest_start, longest_end
    FROM spells
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY longest_days DESC, longest_start) = 1
)
SELECT row_number() OVER (ORDER BY longest_days DESC, stock_code) AS row_no, * FROM longest
