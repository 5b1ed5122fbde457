-- Typed facility names with the records whose name contains them.
-- uses: clean_payments, active_facilities
SELECT * EXCLUDE (facility_code)
FROM (SELECT DISTINCT facility_name FROM clean_payments)
JOIN active_facilities ON fm_name LIKE concat('%', facility_name, '%')
