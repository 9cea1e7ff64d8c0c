SELECT * EXCLUDE (age) FROM $aged_features WHERE age < 7
