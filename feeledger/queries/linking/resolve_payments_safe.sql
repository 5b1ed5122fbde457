-- Each payment once, with a party accepted only if its code, or else its literal name, is unique.
-- uses: clean_payments, active_payees, active_facilities, match_payee_names
WITH payee_codes AS (
    SELECT pm_code AS code, count(*) AS n, min(pm_id) AS id FROM active_payees GROUP BY ALL
), facility_codes AS (
    SELECT facility_code AS code, count(*) AS n, min(fm_id) AS id
    FROM active_facilities GROUP BY ALL
), facility_names AS (
    SELECT facility_name, count(*) AS n, min(fm_id) AS id, min(fm_code) AS code
    FROM (SELECT DISTINCT facility_name FROM clean_payments)
    JOIN active_facilities ON contains(fm_name, facility_name)
    GROUP BY ALL
)
SELECT
    row_id, amount,
    CASE
        WHEN pc.n = 1 THEN 'code' WHEN pc.n > 1 THEN 'ambiguous' ELSE pn.status
    END AS payee_status,
    CASE payee_status WHEN 'code' THEN pc.id WHEN 'name' THEN pn.pm_id END AS pm_id,
    CASE payee_status WHEN 'code' THEN pc.code WHEN 'name' THEN pn.pm_code END AS pm_code,
    CASE
        WHEN fc.n = 1 THEN 'code'
        WHEN fc.n > 1 OR fn.n > 1 THEN 'ambiguous'
        WHEN fn.code IS NOT NULL THEN 'name'
        ELSE 'not_found'
    END AS facility_status,
    CASE facility_status WHEN 'code' THEN fc.id WHEN 'name' THEN fn.id END AS fm_id,
    CASE facility_status WHEN 'code' THEN fc.code WHEN 'name' THEN fn.code END AS fm_code
FROM clean_payments p
LEFT JOIN payee_codes pc ON pc.code = payee_code
LEFT JOIN facility_codes fc ON fc.code = facility_code
JOIN match_payee_names pn ON pn.payee_name IS NOT DISTINCT FROM p.payee_name
LEFT JOIN facility_names fn USING (facility_name)
