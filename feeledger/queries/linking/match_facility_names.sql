-- The verdict on each typed facility name.
-- uses: clean_payments, match_substring
WITH counted AS (
    SELECT n.facility_name, n_payments, count(fm_name) AS n_candidates
    FROM (SELECT facility_name, count(*) AS n_payments FROM clean_payments GROUP BY ALL) n
    LEFT JOIN match_substring m ON m.facility_name IS NOT DISTINCT FROM n.facility_name
    GROUP BY ALL
)
SELECT
    n.facility_name,
    CASE
        WHEN n_candidates > 1 THEN 'ambiguous' WHEN fm_code IS NULL THEN 'not_found' ELSE 'name'
    END AS status,
    n_candidates, n_payments, fm_id, fm_code, fm_name, fm_alt_name, fm_kana
FROM counted n
LEFT JOIN match_substring m
    ON m.facility_name IS NOT DISTINCT FROM n.facility_name
    AND n_candidates = 1 AND fm_code IS NOT NULL
