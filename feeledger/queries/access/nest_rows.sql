-- One nested record per payee found by code.
-- uses: enrich_by_code
WITH elements AS (
    SELECT pm_code, fm_code, fm_id, fm_name, count(*) AS n, sum(amount)::BIGINT AS total
    FROM (SELECT DISTINCT pm_code, fm_code, fm_id, fm_name, row_id, amount FROM enrich_by_code)
    GROUP BY ALL
), payees AS (
    SELECT pm_code, {'id': pm_id, 'name': pm_name, 'kana': pm_kana} AS payee
    FROM enrich_by_code
    QUALIFY row_number() OVER (PARTITION BY pm_code ORDER BY pm_id, pm_name, pm_kana) = 1
)
SELECT
    pm_code, payee,
    list({
        'facility': if(fm_code IS NULL, NULL, {'code': fm_code, 'id': fm_id, 'name': fm_name}),
        'n_payments': n,
        'total_amount': total
    } ORDER BY fm_code, fm_id, fm_name) AS facilities
FROM payees JOIN elements USING (pm_code)
GROUP BY pm_code, payee
