-- Payees that have a code and are not deleted.
SELECT
    nullif(payee_id, '') AS pm_id,
    code AS pm_code,
    nullif(name, '') AS pm_name,
    nullif(kana, '') AS pm_kana
FROM payee_master
WHERE coalesce(deleted_on, 0) = 0 AND code <> ''
