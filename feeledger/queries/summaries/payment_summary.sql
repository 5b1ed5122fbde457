-- One line per category, payee and facility, with the figures of its category and payee name.
-- uses: reportable_payments, max_department, distinct_facility_count
SELECT DISTINCT
    r.* EXCLUDE (row_id, department, amount),
    d.department,
    count(*) OVER name AS payment_count,
    (sum(amount) OVER name)::BIGINT AS total_amount,
    facility_count
FROM reportable_payments r
LEFT JOIN max_department d ON d.payee_code = r.payee_code AND d.facility_code = r.facility_code
LEFT JOIN distinct_facility_count f ON f.category = r.category AND f.payee_name = r.payee_name
WINDOW name AS (PARTITION BY r.category, r.payee_name)
