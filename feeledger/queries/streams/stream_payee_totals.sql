-- Totals and audience per category and payee code.
-- uses: clean_payments
SELECT
    category, payee_code, count(*) AS payment_count, sum(amount)::BIGINT AS total_amount,
    count(DISTINCT facility_code) AS facility_count,
    if(category IS NULL, NULL, if(facility_count = 1, 'district', 'representative')) AS audience,
    max(received_at) AS last_received
FROM clean_payments
WHERE payee_code IS NOT NULL AND facility_code IS NOT NULL
GROUP BY category, payee_code
