SELECT * FROM $evaluation_summary
