-- The greatest department of each payee at each facility.
-- uses: reportable_payments
SELECT payee_code, facility_code, max(department) AS department
FROM reportable_payments WHERE payee_code IS NOT NULL GROUP BY ALL
