-- Facilities with the staff rows that cover them in the chosen month.
-- uses: current_territory, latest_common_snapshot
SELECT
    facility_code, area_code, position_code,
    nullif(employee_name, '') AS employee_name, nullif(area_name, '') AS area_name,
    nullif(branch_name, '') AS branch_name, nullif(district_name, '') AS district_name
FROM current_territory
JOIN staff USING (area_code, position_code)
JOIN latest_common_snapshot USING (yearmon)
