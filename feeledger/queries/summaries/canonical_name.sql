-- The disclosed payee name of each reportable row.
-- uses: reportable_payments
SELECT row_id, payee_code, payee_name FROM reportable_payments
