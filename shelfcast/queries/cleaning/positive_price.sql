SELECT * FROM $scan_transactions WHERE price > 0
