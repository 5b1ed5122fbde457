-- Summary lines with their audience.
-- uses: payment_summary
SELECT *, if(facility_count = 1, 'district', 'representative') AS audience
FROM payment_summary WHERE facility_count IS NOT NULL
