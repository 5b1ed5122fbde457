-- Unlisted codes that several files pay under the same name.
-- uses: clean_payments, codes_exist
WITH typed AS (
    SELECT 'payee' AS entity, payee_code AS code, payee_name AS spelling, source_file, amount
    FROM clean_payments
    UNION ALL
    SELECT 'facility', facility_code, facility_name, source_file, amount FROM clean_payments
), pairs AS (
    SELECT
        entity, code, translate(spelling, ' 　', '') AS name, count(*) AS n_payments,
        count(DISTINCT source_file) AS n_files, sum(amount) AS amount
    FROM typed WHERE code IS NOT NULL AND name <> '' GROUP BY ALL
), mutual AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY entity, code ORDER BY n_payments DESC, name) = 1
        AND row_number() OVER (PARTITION BY entity, name ORDER BY n_payments DESC, code) = 1
)
SELECT
    entity, code, d.name, d.n_payments, n_files, amount::BIGINT AS total_amount,
    if(
        entity = 'payee',
        (SELECT count(*) FROM payee_master m WHERE translate(m.name, ' 　', '') = d.name),
        (SELECT count(*) FROM facility_master m WHERE contains(translate(m.name, ' 　', ''), d.name))
    ) AS n_agreeing
FROM mutual d JOIN codes_exist USING (entity, code)
WHERE NOT is_listed AND n_files >= 2
