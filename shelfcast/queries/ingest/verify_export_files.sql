WITH counted AS (
    SELECT file_id, count(*) AS line_count FROM export_lines GROUP BY file_id
),
listed AS (
    SELECT file_id, expected_rows,
           coalesce(array_to_string(list_filter(
               ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'CustomerID', 'Country'],
               lambda title: NOT list_contains(string_split(coalesce(header_line, ''), ','), title)
           ), ','), '') AS missing_columns
    FROM export_files
)
SELECT file_id, expected_rows, coalesce(line_count, 0) AS actual_rows, missing_columns,
       CASE WHEN missing_columns IS NULL THEN 'unlisted'
            WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN expected_rows IS NULL THEN 'no_count'
            WHEN expected_rows <> actual_rows THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM listed FULL JOIN counted USING (file_id)
