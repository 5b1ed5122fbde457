-- Payments whose code stands only on deleted master rows.
-- uses: clean_payments
WITH deleted AS (
    SELECT entity, code, max(deleted_on) AS deleted_on
    FROM (
        SELECT 'payee' AS entity, code, deleted_on FROM payee_master
        UNION ALL
        SELECT 'facility', nullif(code_prefix, '') || nullif(code_suffix, ''), deleted_on
        FROM facility_master
    )
    GROUP BY entity, code
    HAVING bool_and(coalesce(deleted_on, 0) <> 0)
), parties AS (
    SELECT
        row_id, amount,
        unnest(['payee', 'facility']) AS entity,
        unnest([payee_code, facility_code]) AS code,
        make_timestamp(epoch_us(coalesce(submitted_at, received_at))) AS submitted
    FROM clean_payments
)
SELECT
    row_id, entity, code, amount, deleted_on,
    strftime(submitted, '%Y%m%d')::INT < deleted_on AS valid_when_submitted
FROM parties JOIN deleted USING (entity, code)
