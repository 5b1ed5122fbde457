-- The raw lines that no correction deletes and whose amount does not read '0'.
SELECT p.* EXCLUDE (submitted_at, received_at)
FROM raw_payments p
ANTI JOIN payment_corrections c ON c.row_id = p.row_id AND lower(change_kind) = 'delete'
WHERE p.amount IS DISTINCT FROM '0'
