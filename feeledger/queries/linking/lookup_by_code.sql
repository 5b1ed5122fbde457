-- Payments with the payees that have their code.
-- uses: clean_payments, active_payees
SELECT row_id, payee_code, m.*
FROM clean_payments LEFT JOIN active_payees m ON payee_code = pm_code
