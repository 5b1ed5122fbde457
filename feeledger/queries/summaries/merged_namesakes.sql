-- Each payee code's share in the totals that mix several.
-- uses: reportable_payments
SELECT
    category, payee_name, payee_code, count(*) AS own_count, sum(amount)::BIGINT AS own_amount,
    (sum(count(*)) OVER name)::BIGINT AS group_count,
    (sum(sum(amount)) OVER name)::BIGINT AS group_amount,
    count(*) OVER name AS n_codes
FROM reportable_payments
GROUP BY category, payee_name, payee_code
WINDOW name AS (PARTITION BY category, payee_name)
QUALIFY n_codes > 1
