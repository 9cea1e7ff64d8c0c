WITH merged AS $all_clean_lines,
passed AS $demand_arrivals,
batches AS (
    SELECT batch_no, count(*) AS received,
           count(*) - (SELECT count(*) FROM passed p WHERE p.batch_no = a.batch_no) AS rejected,
           (SELECT count(*) FROM merged WHERE first_batch = a.batch_no) AS inserted,
           (SELECT count(*) FROM merged WHERE first_batch IS NULL OR first_batch <= a.batch_no) AS table_rows
    FROM invoice_arrivals a
    GROUP BY batch_no
)
SELECT batch_no, received, rejected, inserted, received - rejected - inserted AS duplicates, table_rows FROM batches
