-- Payments per position that covered their facility in the month of submission.
-- uses: clean_payments, common_months
WITH dated AS (
    SELECT facility_code, amount, (
        SELECT max(yearmon) FROM common_months
        WHERE yearmon
            <= strftime(make_timestamp(epoch_us(coalesce(submitted_at, received_at))), '%Y%m')
    ) AS yearmon
    FROM clean_payments
), staffed AS (
    SELECT DISTINCT yearmon, facility_code, area_code, position_code
    FROM territory JOIN staff USING (yearmon, area_code, position_code)
    WHERE area_code <> '' AND position_code <> ''
)
SELECT
    yearmon, area_code, position_code, count(*) AS n_payments, sum(amount)::BIGINT AS total_amount,
    count(DISTINCT facility_code) AS n_facilities
FROM dated LEFT JOIN staffed USING (yearmon, facility_code)
GROUP BY ALL
