SELECT * EXCLUDE (spend) FROM $scored_customers
