-- Rows that codes alone leave open.
-- uses: enrich_by_code
SELECT
    row_id, payee_name, facility_name,
    pm_id IS NULL AS payee_open,
    fm_name IS NULL AS facility_open
FROM enrich_by_code
WHERE pm_id IS NULL OR fm_name IS NULL
