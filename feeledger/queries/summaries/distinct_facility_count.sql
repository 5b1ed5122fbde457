-- Facilities per category and payee name; unknown if either is missing.
-- uses: reportable_payments
SELECT
    category, payee_name,
    if(category IS NULL OR payee_name IS NULL, NULL, count(DISTINCT facility_code))
        AS facility_count
FROM reportable_payments GROUP BY category, payee_name
