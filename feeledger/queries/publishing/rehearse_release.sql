-- The summary rows that would appear or change if the held-back files were published too.
-- uses: payment_summary, payment_summary_over_passing_lines
SELECT
    released.* EXCLUDE (department, payment_count, total_amount, facility_count),
    if(live.payment_count IS NULL, 'added', 'changed') AS change_type,
    live.department AS old_department, released.department AS new_department,
    live.payment_count AS old_payment_count, released.payment_count AS new_payment_count,
    live.total_amount AS old_total_amount, released.total_amount AS new_total_amount,
    live.facility_count AS old_facility_count, released.facility_count AS new_facility_count
FROM (FROM payment_summary EXCEPT FROM payment_summary_over_passing_lines) released
LEFT JOIN payment_summary_over_passing_lines live ON [
    released.category, released.payee_code, released.payee_name, released.payee_kana,
    released.facility_code, released.facility_name, released.facility_kana
] IS NOT DISTINCT FROM [
    live.category, live.payee_code, live.payee_name, live.payee_kana,
    live.facility_code, live.facility_name, live.facility_kana
]
