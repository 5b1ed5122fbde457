-- Warnings and the verdict for each file and for the whole input.
-- uses: settled_payments
SELECT
    source_file,
    count(*) AS n_payments,
    count(*) FILTER (payee_status IN ('ambiguous', 'not_found')) AS payee_warnings,
    count(*) FILTER (facility_status IN ('ambiguous', 'not_found')) AS facility_warnings,
    n_payments > 0 AND facility_warnings = 0 AS passed
FROM settled_payments
GROUP BY ROLLUP (source_file)
