SELECT *, quantity * price AS revenue FROM $scan_transactions
