SELECT * EXCLUDE (is_leader) FROM $rolling_mean_demand WHERE is_leader ORDER BY sale_date LIMIT 30
