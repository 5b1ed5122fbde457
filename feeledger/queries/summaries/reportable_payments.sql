-- Resolved rows that have a facility, under the names that the reports show.
-- uses: resolve_payments
SELECT
    row_id, category, pm_code AS payee_code, coalesce(pm_name, payee_name) AS payee_name,
    pm_kana AS payee_kana, fm_code AS facility_code, fm_name AS facility_name,
    fm_kana AS facility_kana, department, amount
FROM resolve_payments
WHERE fm_code IS NOT NULL
