-- Payments with the records of both masters that their codes match.
-- uses: clean_payments, active_payees, active_facilities
SELECT p.* EXCLUDE (submitted_at, received_at), m.*, f.* EXCLUDE (facility_code)
FROM clean_payments p
LEFT JOIN active_payees m ON p.payee_code = m.pm_code
LEFT JOIN active_facilities f ON p.facility_code = f.facility_code
