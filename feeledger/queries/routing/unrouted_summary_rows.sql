-- Summary lines that reach nobody.
-- uses: payment_summary, current_territory, assign_staff
SELECT
    * EXCLUDE (department),
    CASE
        WHEN facility_count IS NULL THEN 'no_audience'
        WHEN facility_code IN (SELECT facility_code FROM current_territory) THEN 'no_staff'
        ELSE 'no_territory'
    END AS reason
FROM payment_summary
WHERE facility_count IS NULL OR facility_code NOT IN (SELECT facility_code FROM assign_staff)
