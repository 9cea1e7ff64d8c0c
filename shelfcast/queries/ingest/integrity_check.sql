SELECT NULL::BIGINT AS expected_rows, count(*) AS actual_rows, '' AS missing_columns, NULL::BOOLEAN AS is_intact
FROM $scan_transactions
