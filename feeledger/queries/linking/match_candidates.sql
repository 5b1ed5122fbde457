-- The records behind each ambiguous name.
-- uses: match_exceptions, match_normalized_name, match_substring
WITH ambiguous AS (
    SELECT entity, input_name, count(*) AS n_payments
    FROM match_exceptions WHERE status = 'ambiguous' GROUP BY ALL
)
SELECT
    entity, input_name,
    row_number() OVER (PARTITION BY input_name ORDER BY pm_id, pm_code, pm_name) AS candidate_no,
    pm_id AS candidate_id, pm_code AS candidate_code, pm_name AS candidate_name, n_payments
FROM ambiguous JOIN match_normalized_name ON payee_name = input_name
WHERE entity = 'payee'
UNION ALL
SELECT
    entity, input_name,
    row_number() OVER (PARTITION BY input_name ORDER BY fm_code, fm_id::VARCHAR, fm_name),
    fm_id::VARCHAR, fm_code, fm_name, n_payments
FROM ambiguous JOIN match_substring ON facility_name IS NOT DISTINCT FROM input_name
WHERE entity = 'facility'
