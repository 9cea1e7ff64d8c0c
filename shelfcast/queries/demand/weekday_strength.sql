SELECT max(weekday_cv) AS weekday_cv FROM $weekday_profile
