-- Lines of payees with one facility, numbered per district.
-- uses: payment_summary, assign_staff
SELECT
    area_code, position_code, employee_name, area_name, branch_name, district_name,
    row_number() OVER (
        PARTITION BY area_code, branch_name, district_name
        ORDER BY payee_code, facility_code, position_code, category, payee_name, payee_kana,
            facility_name, facility_kana, employee_name, area_name
    ) AS line_no,
    payee_code, facility_code, payee_name, payee_kana, facility_name, facility_kana,
    department, category, payment_count, total_amount
FROM payment_summary JOIN assign_staff USING (facility_code)
WHERE facility_count = 1
