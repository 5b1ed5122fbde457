-- Lines and money per UTC submission day and category, with the late ones apart.
-- uses: clean_payments
SELECT
    make_timestamp(epoch_us(submitted_at))::DATE AS submission_day, category,
    count(*) AS n_lines, sum(amount)::BIGINT AS total_amount,
    count(*) FILTER (is_late) AS n_late,
    coalesce(sum(amount) FILTER (is_late), 0)::BIGINT AS late_amount
FROM (
    SELECT *, epoch_us(received_at) - epoch_us(submitted_at) > 72 * 3600000000 AS is_late
    FROM clean_payments
)
GROUP BY 1, 2
