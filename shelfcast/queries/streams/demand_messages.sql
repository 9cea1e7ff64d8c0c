SELECT DISTINCT * FROM $demand_arrivals
