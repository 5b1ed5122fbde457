-- Payments to an ambiguous name, with the namesakes that are paid at their facility.
-- uses: clean_payments, active_payees, match_payee_names, match_normalized_name
WITH support AS (
    SELECT c.payee_name, p.facility_code, c.pm_code, count(*) AS n
    FROM (SELECT DISTINCT payee_name, pm_code FROM match_normalized_name) c
    JOIN clean_payments p ON p.payee_code = c.pm_code
    GROUP BY ALL
)
SELECT
    row_id, p.payee_name, p.facility_code, n_candidates,
    count(s.pm_code) AS n_supported,
    if(n_supported = 1, min(s.pm_code), NULL) AS settled_code,
    if(n_supported = 1, min(s.n), NULL) AS n_evidence
FROM clean_payments p
JOIN match_payee_names v ON v.payee_name = p.payee_name AND v.status = 'ambiguous'
LEFT JOIN support s ON s.payee_name = p.payee_name AND s.facility_code = p.facility_code
WHERE NOT EXISTS (SELECT 1 FROM active_payees m WHERE m.pm_code = p.payee_code)
GROUP BY row_id, p.payee_name, p.facility_code, n_candidates
