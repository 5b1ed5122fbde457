-- Filled number cells that are no whole number within their type's range.
WITH cells AS (
    SELECT *, regexp_extract(cell_text, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS digits
    FROM (
        SELECT row_id, source_file, sheet_row, 'amount' AS column_name, amount AS cell_text
        FROM raw_payments
        UNION ALL
        SELECT row_id, source_file, sheet_row, 'reported_count', reported_count FROM raw_payments
    )
    WHERE cell_text <> ''
)
SELECT * EXCLUDE (digits), if(digits = '', 'format', 'overflow') AS reason
FROM cells
WHERE if(column_name = 'amount', try_cast(digits AS BIGINT), try_cast(digits AS INT)) IS NULL
