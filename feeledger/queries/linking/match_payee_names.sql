-- The verdict on each typed payee name.
-- uses: clean_payments, match_normalized_name
WITH counted AS (
    SELECT n.payee_name, n_payments, count(pm_code) AS n_candidates
    FROM (SELECT payee_name, count(*) AS n_payments FROM clean_payments GROUP BY ALL) n
    LEFT JOIN match_normalized_name USING (payee_name)
    GROUP BY ALL
)
SELECT
    n.payee_name,
    CASE n_candidates WHEN 0 THEN 'not_found' WHEN 1 THEN 'name' ELSE 'ambiguous' END AS status,
    n_candidates, n_payments, pm_id, pm_code, pm_name, pm_kana
FROM counted n
LEFT JOIN match_normalized_name m ON m.payee_name = n.payee_name AND n_candidates = 1
