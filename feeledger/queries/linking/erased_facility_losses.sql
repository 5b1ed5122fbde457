-- Payments whose facility code does not survive a payee match by name.
-- uses: enrich_by_code, settled_payments
SELECT DISTINCT
    s.row_id, s.source_file, s.sheet_row, s.pm_code, s.facility_name,
    e.fm_code AS code_before, s.fm_code AS code_after, s.facility_status,
    if(s.fm_code IS NULL, 'lost', 'moved') AS outcome, s.amount
FROM settled_payments s JOIN enrich_by_code e USING (row_id)
WHERE payee_status = 'name' AND e.fm_code IS NOT NULL AND s.fm_code IS DISTINCT FROM e.fm_code
