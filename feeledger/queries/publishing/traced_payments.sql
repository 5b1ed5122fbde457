-- Each resolved row with the report lines made from its summary row, or why there is none.
-- uses: resolve_payments, recipient_lines, report_files, unrouted_summary_rows
WITH payments AS (
    SELECT
        *, coalesce(pm_name, payee_name) AS reported_name,
        [category, pm_code, reported_name, pm_kana, fm_code, fm_name, fm_kana] AS summary_key
    FROM resolve_payments
), lines AS (
    SELECT l.*, audience AS outcome, base_name
    FROM recipient_lines l JOIN report_files f USING (audience, area_code)
    WHERE [l.position_code, l.branch_name, l.district_name]
        IS NOT DISTINCT FROM [f.position_code, f.branch_name, f.district_name]
), ends AS (
    SELECT * FROM lines
    UNION ALL BY NAME
    SELECT * EXCLUDE (total_amount), reason AS outcome FROM unrouted_summary_rows
)
SELECT
    row_id, source_file, sheet_row, p.category, amount, pm_code AS payee_code,
    reported_name AS payee_name, fm_code AS facility_code,
    coalesce(e.outcome, 'no_facility') AS outcome,
    area_code, position_code, branch_name, district_name, base_name,
    (line_no + 1)::INT AS report_row, total_amount AS disclosed_amount
FROM payments p LEFT JOIN ends e ON summary_key IS NOT DISTINCT FROM [
    e.category, e.payee_code, e.payee_name, e.payee_kana,
    e.facility_code, e.facility_name, e.facility_kana
]
