-- Updates and deletes made within 720 hours of their line's arrival.
-- uses: clean_payments, convert_columns
SELECT DISTINCT
    change_id, row_id, stored_kind AS change_kind,
    (epoch_us(changed_at) - epoch_us(received_at)) // 1000000 AS delay_seconds,
    p.amount AS old_amount, if(stored_kind = 'update', c.amount, NULL) AS new_amount
FROM payment_corrections
JOIN convert_columns c USING (change_id)
JOIN clean_payments p USING (row_id)
WHERE stored_kind IN ('update', 'delete')
    AND epoch_us(changed_at) - epoch_us(received_at) BETWEEN 0 AND 720 * 3600000000
