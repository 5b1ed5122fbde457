-- Facility names on at least one in 500 of the named lines without a usable code.
-- uses: enrich_by_code
SELECT facility_name, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS n_lines
FROM (SELECT DISTINCT row_id, facility_name FROM enrich_by_code WHERE fm_code IS NULL)
WHERE facility_name IS NOT NULL
GROUP BY facility_name
QUALIFY estimated_lines * 500 >= n_lines
