SELECT * FROM $scan_transactions WHERE quantity > 0
