-- Payments whose name agrees with none of the records that have their code.
-- uses: enrich_by_code
WITH compared AS (
    SELECT
        row_id, 'payee' AS entity, pm_code AS code, payee_name AS input_name,
        pm_name AS name, amount,
        translate(pm_name, ' 　', '') = translate(payee_name, ' 　', '') AS agrees
    FROM enrich_by_code
    UNION ALL
    SELECT
        row_id, 'facility', fm_code, facility_name, fm_name, amount,
        contains(translate(fm_name, ' 　', ''), translate(facility_name, ' 　', ''))
    FROM enrich_by_code
)
SELECT row_id, entity, code, input_name, min(name) AS master_name, amount
FROM compared
WHERE code IS NOT NULL AND translate(input_name, ' 　', '') <> ''
GROUP BY row_id, entity, code, input_name, amount
HAVING count(*) FILTER (agrees) = 0
