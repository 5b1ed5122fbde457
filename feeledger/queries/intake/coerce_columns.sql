-- Typed cells with the names of those that were discarded.
-- uses: clean_payments, cell_errors
SELECT
    p.* EXCLUDE (source_file, sheet_row, submitted_at, received_at),
    coalesce(names, []) AS failed_columns
FROM clean_payments p
LEFT JOIN (
    SELECT row_id, list(column_name ORDER BY column_name) AS names FROM cell_errors GROUP BY row_id
) USING (row_id)
