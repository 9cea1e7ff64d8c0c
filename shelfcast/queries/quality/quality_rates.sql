SELECT avg(if(customer_id IS NULL, 1, 0)) AS missing_customer_share,
       avg(if(is_cancellation, 1, 0)) AS cancellation_share,
       avg(if(quantity < 0, 1, 0)) AS negative_qty_share,
       avg(if(price = 0, 1, 0)) AS zero_price_share,
       avg(if(price < 0, 1, 0)) AS negative_price_share
FROM $flagged_lines
