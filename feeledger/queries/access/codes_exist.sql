-- Whether each code in the payments is listed, active and covered.
-- uses: clean_payments, active_payees, active_facilities
SELECT
    'payee' AS entity, p.code, n_payments,
    EXISTS (SELECT 1 FROM payee_master m WHERE m.code = p.code) AS is_listed,
    EXISTS (SELECT 1 FROM active_payees WHERE pm_code = p.code) AS is_active,
    NULL::BOOLEAN AS is_covered
FROM (SELECT payee_code AS code, count(*) AS n_payments FROM clean_payments GROUP BY ALL) p
WHERE p.code IS NOT NULL
UNION ALL
SELECT
    'facility', code, n_payments,
    EXISTS (
        SELECT 1 FROM facility_master
        WHERE nullif(code_prefix, '') || nullif(code_suffix, '') = code
    ),
    EXISTS (SELECT 1 FROM active_facilities WHERE facility_code = code),
    EXISTS (SELECT 1 FROM territory WHERE facility_code = code AND yearmon = '201305')
FROM (SELECT facility_code AS code, count(*) AS n_payments FROM clean_payments GROUP BY ALL)
WHERE code IS NOT NULL
