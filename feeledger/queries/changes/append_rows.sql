-- The raw lines followed by the inserts.
-- uses: inserted_lines
SELECT * EXCLUDE (submitted_at, received_at), NULL::BIGINT AS change_id FROM raw_payments
UNION ALL
SELECT * FROM inserted_lines
