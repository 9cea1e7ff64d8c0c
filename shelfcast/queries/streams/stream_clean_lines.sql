SELECT DISTINCT * EXCLUDE (arrival_id, batch_no, arrived_ts) FROM $demand_arrivals
