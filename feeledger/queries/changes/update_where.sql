-- Typed payments with negative amounts booked as refunds.
-- uses: clean_payments
SELECT * EXCLUDE (source_file, sheet_row, submitted_at, received_at) REPLACE (
    if(changed, 'refund', category) AS category, if(changed, 0, reported_count) AS reported_count
)
FROM (SELECT *, coalesce(amount < 0 AND category <> 'refund', false) AS changed FROM clean_payments)
