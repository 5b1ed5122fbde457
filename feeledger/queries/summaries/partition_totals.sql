-- Count and total per category and payee name.
-- uses: reportable_payments
SELECT category, payee_name, count(*) AS payment_count, sum(amount)::BIGINT AS total_amount
FROM reportable_payments GROUP BY ALL
