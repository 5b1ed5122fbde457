-- Payee codes as typed and as meant.
-- uses: clean_payments
SELECT r.payee_code AS typed_code, p.payee_code AS code, count(*) AS n_payments
FROM raw_payments r JOIN clean_payments p USING (row_id)
GROUP BY ALL
