-- Fees above ten times the lower median of their category and title.
-- uses: clean_payments
SELECT
    row_id, category, title, amount,
    quantile_disc(amount, 0.5) OVER peers AS median_amount,
    count(*) OVER peers AS group_size,
    amount / median_amount AS ratio
FROM clean_payments
WHERE amount > 0
WINDOW peers AS (PARTITION BY category, title)
QUALIFY amount > 10 * median_amount::HUGEINT
