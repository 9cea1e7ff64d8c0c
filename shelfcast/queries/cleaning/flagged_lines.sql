SELECT *,
       coalesce(starts_with(invoice, 'C'), false) AS is_cancellation,
       coalesce(quantity <= 0, true) AS bad_quantity,
       NOT coalesce(regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]*'), false) AS non_product,
       coalesce(price <= 0, true) AS bad_price,
       NOT (is_cancellation OR bad_quantity OR non_product OR bad_price) AS is_demand
FROM $scan_transactions
