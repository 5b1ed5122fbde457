-- The lines of both reports under their recipient, with the label that names a file.
-- uses: district_report, representative_report
SELECT
    'district' AS audience,
    concat(area_name, '-', branch_name, '-', district_name) AS label,
    * REPLACE (NULL::VARCHAR AS position_code)
FROM district_report
UNION ALL
SELECT
    'representative',
    concat(area_name, '-', branch_name, '-', district_name, '-', employee_name),
    * REPLACE (NULL AS branch_name, NULL AS district_name)
FROM representative_report
