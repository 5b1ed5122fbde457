-- The typed lines of each file's latest delivery.
-- uses: clean_payments
SELECT * EXCLUDE (submitted_at)
FROM clean_payments
QUALIFY received_at = max(received_at) OVER (PARTITION BY source_file)
