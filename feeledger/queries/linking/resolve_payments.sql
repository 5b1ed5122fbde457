-- Code matches, then a pass over payee names, then a pass over facility names.
-- uses: enrich_by_code, match_payee_names, match_facility_names
WITH payee_decided AS (
    SELECT
        e.*, v AS verdict,
        CASE count(*) FILTER (e.pm_id IS NULL) OVER (PARTITION BY source_file, row_id)
            WHEN 0 THEN 'code' WHEN 1 THEN v.status ELSE 'ambiguous'
        END AS payee_status
    FROM enrich_by_code e JOIN match_payee_names v ON v.payee_name IS NOT DISTINCT FROM e.payee_name
), payee_passed AS (
    SELECT * EXCLUDE (verdict) REPLACE (
        if(payee_status = 'name', verdict.pm_id, pm_id) AS pm_id,
        if(payee_status = 'name', verdict.pm_code, pm_code) AS pm_code,
        if(payee_status = 'name', verdict.pm_name, pm_name) AS pm_name,
        if(payee_status = 'name', verdict.pm_kana, pm_kana) AS pm_kana,
        if(payee_status = 'name', 0, fm_id) AS fm_id,
        if(payee_status = 'name', NULL, fm_code) AS fm_code,
        if(payee_status = 'name', NULL, fm_name) AS fm_name,
        if(payee_status = 'name', NULL, fm_alt_name) AS fm_alt_name,
        if(payee_status = 'name', NULL, fm_kana) AS fm_kana
    )
    FROM payee_decided
), facility_decided AS (
    SELECT
        e.*, v AS verdict,
        CASE count(*) FILTER (e.fm_name IS NULL) OVER (PARTITION BY source_file, row_id)
            WHEN 0 THEN 'code' WHEN 1 THEN v.status ELSE 'ambiguous'
        END AS facility_status
    FROM payee_passed e
    JOIN match_facility_names v ON v.facility_name IS NOT DISTINCT FROM e.facility_name
)
SELECT * EXCLUDE (verdict) REPLACE (
    if(facility_status = 'name', verdict.fm_id, fm_id) AS fm_id,
    if(facility_status = 'name', verdict.fm_code, fm_code) AS fm_code,
    if(facility_status = 'name', verdict.fm_name, fm_name) AS fm_name,
    if(facility_status = 'name', verdict.fm_alt_name, fm_alt_name) AS fm_alt_name,
    if(facility_status = 'name', verdict.fm_kana, fm_kana) AS fm_kana
)
FROM facility_decided
