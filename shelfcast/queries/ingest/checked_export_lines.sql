WITH accepted AS (
    SELECT file_id, string_split(header_line, ',') AS header
    FROM export_files JOIN $verify_export_files USING (file_id)
    WHERE status = 'ok'
),
split AS (
    SELECT file_id, line_no, line_text, header,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS quotes_closed,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           ) AS fields
    FROM export_lines LEFT JOIN accepted USING (file_id)
),
named AS (
    SELECT *,
           fields[list_position(header, 'Invoice')] AS invoice,
           fields[list_position(header, 'StockCode')] AS stock_code,
           fields[list_position(header, 'Description')] AS description,
           fields[list_position(header, 'Quantity')] AS quantity_text,
           fields[list_position(header, 'InvoiceDate')] AS time_text,
           fields[list_position(header, 'Price')] AS price_text,
           fields[list_position(header, 'CustomerID')] AS customer_text,
           fields[list_position(header, 'Country')] AS country
    FROM split
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?[0-9]+')
                THEN try_cast(quantity_text AS BIGINT) END AS quantity,
           CASE WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text
                THEN try_cast(time_text AS TIMESTAMP) END AS invoice_ts,
           CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)|NaN')
                THEN try_cast(price_text AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(customer_text, '[+-]?[0-9]+(\.0)?')
                THEN try_cast(split_part(customer_text, '.', 1) AS BIGINT) END AS customer_id
    FROM named
)
SELECT file_id, line_no, line_text, invoice, stock_code, description, quantity, invoice_ts,
       CASE WHEN NOT isnan(amount) THEN amount END AS price, customer_id, country,
       CASE WHEN header IS NULL THEN 'file'
            WHEN NOT quotes_closed OR len(fields) <> len(header) THEN 'shape'
            WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'Quantity'
            WHEN time_text IS NOT NULL AND invoice_ts IS NULL THEN 'InvoiceDate'
            WHEN price_text IS NOT NULL AND amount IS NULL THEN 'Price'
            WHEN customer_text IS NOT NULL AND customer_id IS NULL THEN 'CustomerID' END AS reason
FROM typed
