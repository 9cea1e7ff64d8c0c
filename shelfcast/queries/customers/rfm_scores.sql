SELECT * FROM $customer_rfm ORDER BY monetary DESC, customer_id LIMIT 20
