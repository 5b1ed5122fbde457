-- The ten best-paid payee codes of each facility code.
-- uses: clean_payments
SELECT
    facility_code, payee_code,
    (rank() OVER (PARTITION BY facility_code ORDER BY sum(amount) DESC))::INT AS payee_rank,
    count(*) AS payment_count,
    sum(amount)::BIGINT AS total_amount,
    (sum(sum(amount)) OVER (PARTITION BY facility_code))::BIGINT AS facility_amount,
    total_amount / nullif(facility_amount, 0) AS share
FROM clean_payments
WHERE facility_code IS NOT NULL AND payee_code IS NOT NULL
GROUP BY facility_code, payee_code
QUALIFY payee_rank <= 10
