-- Facilities that are not deleted; facility_code needs both halves of the code.
SELECT
    nullif(code_prefix, '') || nullif(code_suffix, '') AS facility_code,
    facility_id AS fm_id,
    nullif(concat(code_prefix, code_suffix), '') AS fm_code,
    nullif(name, '') AS fm_name,
    nullif(alt_name, '') AS fm_alt_name,
    nullif(kana, '') AS fm_kana
FROM facility_master
WHERE coalesce(deleted_on, 0) = 0
