-- The first master row of each payee code in the payments.
-- uses: clean_payments
SELECT
    payee_code,
    count(code) OVER (PARTITION BY payee_code) AS n_rows,
    CASE n_rows WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS cardinality,
    nullif(payee_id, '') AS first_id, nullif(name, '') AS first_name,
    deleted_on AS first_deleted_on,
    if(n_rows = 1, first_name, NULL) AS single_name
FROM (SELECT DISTINCT payee_code FROM clean_payments WHERE payee_code IS NOT NULL)
LEFT JOIN payee_master ON code = payee_code
QUALIFY row_number() OVER (PARTITION BY payee_code ORDER BY first_id, first_name, deleted_on) = 1
