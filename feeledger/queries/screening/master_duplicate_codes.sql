-- Codes on several active rows, with the money that their copies add.
-- uses: clean_payments, active_payees, active_facilities
WITH repeated AS (
    SELECT entity, code, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
        count(DISTINCT name) AS n_names
    FROM (
        SELECT 'payee' AS entity, pm_code AS code, pm_id AS id, pm_name AS name FROM active_payees
        UNION ALL
        SELECT 'facility', facility_code, fm_id::VARCHAR, fm_name FROM active_facilities
    )
    WHERE code IS NOT NULL GROUP BY entity, code HAVING count(*) > 1
), paid AS (
    SELECT 'payee' AS entity, payee_code AS code, amount FROM clean_payments
    UNION ALL
    SELECT 'facility', facility_code, amount FROM clean_payments
)
SELECT
    entity, code, n_rows, n_ids, n_names, count(amount) AS n_payments,
    coalesce(sum(amount * (n_rows - 1)), 0)::BIGINT AS extra_amount
FROM repeated LEFT JOIN paid USING (entity, code)
GROUP BY ALL
