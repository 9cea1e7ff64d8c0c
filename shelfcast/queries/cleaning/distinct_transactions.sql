SELECT DISTINCT * FROM $scan_transactions
