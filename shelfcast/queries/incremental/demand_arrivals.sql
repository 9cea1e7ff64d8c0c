SELECT *
FROM invoice_arrivals
WHERE NOT coalesce(starts_with(invoice, 'C'), false) AND regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]*')
  AND quantity > 0 AND price > 0 AND NOT isnan(price)
