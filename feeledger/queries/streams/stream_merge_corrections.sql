-- The corrected lines, however the corrections arrive.
-- uses: merge_corrections
SELECT
    if(source_file IS NULL, NULL, row_id) AS original_row_id, change_id,
    * EXCLUDE (row_id, source_file, sheet_row, change_id)
FROM merge_corrections
