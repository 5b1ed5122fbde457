-- The feed's inserts under the keys that follow the greatest stored one.
SELECT
    (SELECT coalesce(max(row_id), 0) FROM raw_payments) + row_number() OVER (ORDER BY change_id)
        AS row_id,
    NULL::VARCHAR AS source_file, NULL::INT AS sheet_row,
    * EXCLUDE (change_id, changed_at, change_kind, row_id, urgent), change_id
FROM (SELECT DISTINCT * FROM payment_corrections WHERE lower(change_kind) = 'insert')
