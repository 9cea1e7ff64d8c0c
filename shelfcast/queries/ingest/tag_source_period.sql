SELECT *,
       CASE WHEN invoice_ts < TIMESTAMP '2010-12-01' THEN 'Year 2009-2010' ELSE 'Year 2010-2011' END AS source_period
FROM $scan_transactions
