SELECT dayofweek, day_count, total_days FROM $weekday_profile
