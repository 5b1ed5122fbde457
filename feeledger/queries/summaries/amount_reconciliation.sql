-- Rows and money per category, on their way in and by where they end.
-- uses: clean_payments, resolve_payments, reportable_payments, distinct_facility_count
-- uses: current_territory, assign_staff
WITH booked AS (
    SELECT category, 'input' AS outcome, amount FROM clean_payments
    UNION ALL
    SELECT category, 'copies', amount FROM resolve_payments
    QUALIFY row_number() OVER (PARTITION BY row_id) > 1
    UNION ALL
    SELECT category, 'no_facility', amount FROM resolve_payments WHERE fm_code IS NULL
    UNION ALL
    SELECT
        category,
        CASE
            WHEN facility_count IS NULL THEN 'no_audience'
            WHEN facility_code IN (SELECT facility_code FROM assign_staff)
                THEN if(facility_count = 1, 'district', 'representative')
            WHEN facility_code IN (SELECT facility_code FROM current_territory) THEN 'no_staff'
            ELSE 'no_territory'
        END,
        amount
    FROM reportable_payments LEFT JOIN distinct_facility_count USING (category, payee_name)
)
SELECT category, outcome, count(*) AS n_rows, sum(amount)::BIGINT AS total_amount
FROM booked GROUP BY ALL
