-- Lines that repeat an earlier one of their delivery.
-- uses: clean_payments
SELECT
    row_id, source_file, sheet_row, amount,
    first_value(row_id) OVER equal_lines AS first_row_id,
    sheet_row::BIGINT - first_value(sheet_row) OVER equal_lines AS rows_apart,
    count(*) OVER equal_lines AS group_size
FROM clean_payments
WINDOW equal_lines AS (
    PARTITION BY source_file, received_at, payee_code, nullif(translate(payee_name, ' 　', ''), ''),
        facility_code, facility_name, department, title, category, amount, reported_count
    ORDER BY sheet_row, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_id <> first_row_id
