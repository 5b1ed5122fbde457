-- Typed payee names with the records whose name is equal but for spaces.
-- uses: clean_payments, active_payees
SELECT *
FROM (SELECT DISTINCT payee_name FROM clean_payments)
JOIN active_payees ON nullif(translate(payee_name, ' 　', ''), '') = translate(pm_name, ' 　', '')
