-- The raw lines after all updates, deletes and inserts.
-- uses: update_by_key, inserted_lines
SELECT p.*
FROM update_by_key p
ANTI JOIN payment_corrections c ON c.row_id = p.row_id AND lower(change_kind) = 'delete'
UNION ALL
SELECT * FROM inserted_lines
