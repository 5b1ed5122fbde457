-- The cells of each recipient's report, by line.
-- uses: recipient_lines
SELECT * EXCLUDE (label, employee_name, area_name, payee_code, facility_code) FROM recipient_lines
