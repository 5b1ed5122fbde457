-- The raw lines, each with the cells of its latest update.
WITH winners AS (
    SELECT * FROM payment_corrections WHERE lower(change_kind) = 'update'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT p.* EXCLUDE (submitted_at, received_at), NULL::BIGINT AS change_id
FROM raw_payments p ANTI JOIN winners w ON w.row_id = p.row_id
UNION ALL
SELECT
    p.row_id, source_file, sheet_row,
    w.* EXCLUDE (change_id, changed_at, change_kind, row_id, urgent), change_id
FROM raw_payments p JOIN winners w ON w.row_id = p.row_id
