-- Corrections in their typed and their stored form.
WITH typed AS (
    SELECT DISTINCT
        change_id,
        CASE lower(coalesce(change_kind, ''))
            WHEN '' THEN 0 WHEN 'insert' THEN 1 WHEN 'update' THEN 2 WHEN 'delete' THEN 3
        END AS kind_no,
        coalesce(regexp_full_match(lower(urgent), '[\t-\r ]*true[\t-\r ]*'), false) AS is_urgent,
        coalesce(try_cast(
            regexp_extract(amount, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS BIGINT
        ), 0) AS amount
    FROM payment_corrections
)
SELECT
    change_id, kind_no, kind_no IS NULL AS rejected, is_urgent, amount, amount < 0 AS is_refund,
    CASE kind_no WHEN 1 THEN 'insert' WHEN 2 THEN 'update' WHEN 3 THEN 'delete' END AS stored_kind,
    is_urgent::INT AS stored_urgent
FROM typed
