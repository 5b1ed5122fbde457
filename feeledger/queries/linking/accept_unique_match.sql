-- Typed names that identify exactly one record.
-- uses: match_payee_names, match_facility_names
SELECT 'payee' AS entity, payee_name AS input_name, pm_code AS code, pm_name AS master_name
FROM match_payee_names WHERE status = 'name'
UNION ALL
SELECT 'facility', facility_name, fm_code, fm_name FROM match_facility_names WHERE status = 'name'
