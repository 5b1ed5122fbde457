-- Facilities and positions that would lose or double report lines, per common month.
-- uses: common_months, active_facilities
WITH active AS (
    SELECT DISTINCT facility_code FROM active_facilities WHERE facility_code IS NOT NULL
), usable AS (
    SELECT * FROM territory JOIN common_months USING (yearmon)
), positions AS (
    SELECT
        yearmon, area_code, position_code, count(*) AS territory_rows,
        (
            SELECT count(*) FROM staff s
            WHERE s.yearmon = t.yearmon AND s.area_code = t.area_code
                AND s.position_code = t.position_code
        ) AS holders
    FROM usable t WHERE area_code <> '' AND position_code <> ''
    GROUP BY yearmon, area_code, position_code
)
SELECT
    yearmon, 'uncovered_facility' AS gap, facility_code,
    NULL::VARCHAR AS area_code, NULL::VARCHAR AS position_code, 0::BIGINT AS territory_rows
FROM (
    SELECT unnest((SELECT list(yearmon) FROM common_months)) AS yearmon, facility_code FROM active
    EXCEPT
    SELECT yearmon, facility_code FROM usable
)
UNION ALL
SELECT yearmon, 'unknown_facility', facility_code, NULL, NULL, count(*)
FROM usable WHERE facility_code <> '' AND facility_code NOT IN (SELECT facility_code FROM active)
GROUP BY yearmon, facility_code
UNION ALL
SELECT
    yearmon, if(holders = 0, 'unstaffed_position', 'shared_position'), NULL,
    area_code, position_code, territory_rows
FROM positions WHERE holders <> 1
