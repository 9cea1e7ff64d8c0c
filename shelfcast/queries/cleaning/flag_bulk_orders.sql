SELECT *, median(quantity::DOUBLE) OVER (PARTITION BY stock_code) AS median_qty
FROM $clean_transactions
QUALIFY quantity > 10 * median_qty
