SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, stock_code))::INT AS rnk,
       stock_code, sum(quantity)::BIGINT AS total_qty
FROM $clean_transactions
GROUP BY stock_code
QUALIFY rnk <= 50
