-- Line contents that a file's first and latest deliveries hold unequally often.
-- uses: clean_payments
SELECT
    * EXCLUDE (is_first, is_latest),
    count(*) FILTER (is_first) AS n_first,
    count(*) FILTER (is_latest) AS n_latest
FROM (
    SELECT
        * EXCLUDE (row_id, sheet_row, submitted_at, received_at),
        received_at = min(received_at) OVER (PARTITION BY source_file) AS is_first,
        received_at = max(received_at) OVER (PARTITION BY source_file) AS is_latest
    FROM clean_payments
)
GROUP BY ALL
HAVING n_first <> n_latest
