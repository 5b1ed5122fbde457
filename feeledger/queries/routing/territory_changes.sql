-- Sets of positions that differ from those of the month before.
WITH assigned AS (
    SELECT yearmon, facility_code, area_code, list_sort(list(DISTINCT position_code)) AS positions
    FROM territory
    WHERE regexp_full_match(yearmon, '[0-9]{4}(0[1-9]|1[0-2])')
        AND facility_code <> '' AND area_code <> '' AND position_code <> ''
    GROUP BY ALL
), steps AS (
    SELECT yearmon, lag(yearmon) OVER (ORDER BY yearmon) AS previous_yearmon
    FROM (SELECT DISTINCT yearmon FROM assigned)
    QUALIFY previous_yearmon IS NOT NULL
), earlier AS (
    SELECT s.*, facility_code, area_code, positions
    FROM steps s JOIN assigned a ON a.yearmon = s.previous_yearmon
), later AS (
    SELECT * FROM steps JOIN assigned USING (yearmon)
)
SELECT
    yearmon, facility_code, area_code, previous_yearmon,
    CASE
        WHEN e.positions IS NULL THEN 'added' WHEN l.positions IS NULL THEN 'dropped'
        ELSE 'reassigned'
    END AS change_type,
    coalesce(e.positions, []) AS old_positions,
    coalesce(l.positions, []) AS new_positions
FROM earlier e FULL JOIN later l USING (yearmon, previous_yearmon, facility_code, area_code)
WHERE e.positions IS DISTINCT FROM l.positions
