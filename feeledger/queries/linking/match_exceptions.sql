-- Parties that are ambiguous or were not found.
-- uses: settled_payments, match_payee_names, match_facility_names
SELECT
    row_id, source_file, sheet_row, 'payee' AS entity, payee_status AS status,
    p.payee_name AS input_name, n_candidates, false AS blocks_publishing
FROM settled_payments p JOIN match_payee_names v ON v.payee_name IS NOT DISTINCT FROM p.payee_name
WHERE payee_status IN ('ambiguous', 'not_found')
UNION ALL
SELECT
    row_id, source_file, sheet_row, 'facility', facility_status, p.facility_name, n_candidates, true
FROM settled_payments p
JOIN match_facility_names v ON v.facility_name IS NOT DISTINCT FROM p.facility_name
WHERE facility_status IN ('ambiguous', 'not_found')
