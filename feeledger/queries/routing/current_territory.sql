-- The distinct territory rows of the chosen month.
-- uses: latest_common_snapshot
SELECT DISTINCT
    facility_code, nullif(area_code, '') AS area_code, nullif(position_code, '') AS position_code
FROM territory JOIN latest_common_snapshot USING (yearmon)
WHERE facility_code <> ''
