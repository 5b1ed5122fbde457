-- Totals per category and person.
-- uses: clean_payments, resolve_payments_safe
SELECT
    category, pm_code AS payee_code,
    if(pm_code IS NULL, nullif(translate(payee_name, ' 　', ''), ''), NULL) AS unmatched_name,
    count(*) AS payment_count, sum(p.amount)::BIGINT AS total_amount,
    count(DISTINCT fm_code) AS facility_count
FROM clean_payments p JOIN resolve_payments_safe USING (row_id)
GROUP BY 1, 2, 3
