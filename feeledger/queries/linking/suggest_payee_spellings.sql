-- Unknown payee names with the master names that one edit of a code point turns them into.
-- uses: match_payee_names, active_payees
WITH typed AS (
    SELECT payee_name, n_payments, translate(payee_name, ' 　', '') AS a
    FROM match_payee_names WHERE status = 'not_found'
), listed AS (
    SELECT DISTINCT pm_code, pm_name, translate(pm_name, ' 　', '') AS b FROM active_payees
), cut AS (
    -- One edit leaves the first or the last code point alone, unless a name has only one.
    SELECT *, unnest(range(greatest(length(a), length(b)))) AS i
    FROM typed JOIN listed ON a[1] = b[1] OR a[-1] = b[-1] OR length(a) = 1
    WHERE a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 1
), pairs AS (
    SELECT DISTINCT payee_name, pm_code, pm_name, n_payments
    FROM cut
    WHERE left(a, i) = left(b, i) AND (
        substr(a, i + 2) = substr(b, i + 2)
        OR substr(a, i + 1) = substr(b, i + 2)
        OR substr(a, i + 2) = substr(b, i + 1)
    )
)
SELECT
    payee_name, pm_code AS candidate_code, pm_name AS candidate_name,
    count(*) OVER (PARTITION BY payee_name) AS n_suggestions, n_payments
FROM pairs
