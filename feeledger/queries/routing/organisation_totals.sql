-- The payments that each unit of the organisation covers.
-- uses: resolve_payments_safe, assign_staff
WITH units AS (
    SELECT facility_code, 'district' AS level, area_code, branch_name, district_name
    FROM assign_staff
    UNION SELECT facility_code, 'branch', area_code, branch_name, NULL FROM assign_staff
    UNION SELECT facility_code, 'area', area_code, NULL, NULL FROM assign_staff
    UNION SELECT facility_code, 'all', NULL, NULL, NULL FROM assign_staff
)
SELECT
    level, area_code, branch_name, district_name,
    count(*) AS n_payments, sum(amount)::BIGINT AS total_amount,
    count(DISTINCT pm_code) AS n_payees, count(DISTINCT fm_code) AS n_facilities
FROM resolve_payments_safe JOIN units ON facility_code = fm_code
GROUP BY ALL
