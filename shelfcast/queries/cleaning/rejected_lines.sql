SELECT * EXCLUDE (is_demand) FROM $flagged_lines WHERE NOT is_demand
