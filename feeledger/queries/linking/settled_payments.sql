-- Each payment once, with what all its resolved rows have in common.
-- uses: resolve_payments
SELECT DISTINCT * EXCLUDE (pm_id, pm_name, pm_kana, fm_id, fm_name, fm_alt_name, fm_kana)
FROM resolve_payments
