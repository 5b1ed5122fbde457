-- The resolved rows, however the lines arrive.
-- uses: resolve_payments
SELECT
    row_id, source_file, sheet_row, category, amount, payee_status, pm_id, pm_code, pm_name,
    facility_status, fm_id, fm_code, fm_name
FROM resolve_payments
