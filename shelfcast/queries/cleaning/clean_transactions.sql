SELECT DISTINCT * FROM $demand_rows
