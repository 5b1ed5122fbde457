-- The counts of a run over the raw payments.
-- uses: clean_payments, resolve_payments, settled_payments, match_exceptions, payment_summary
-- uses: unrouted_summary_rows, district_report, representative_report, report_files
-- uses: latest_common_snapshot
WITH counts AS (
    SELECT
        (SELECT count(*) FROM clean_payments) AS rows_loaded,
        (SELECT count(*) FROM resolve_payments) AS rows_resolved,
        (SELECT count(*) FROM settled_payments WHERE payee_status = 'name') AS payees_by_name,
        (SELECT count(*) FROM settled_payments WHERE facility_status = 'name')
            AS facilities_by_name,
        (SELECT count(*) FROM match_exceptions WHERE entity = 'payee') AS payee_warnings,
        (SELECT count(*) FROM match_exceptions WHERE entity = 'facility') AS facility_warnings,
        (SELECT count(*) FROM resolve_payments WHERE fm_code IS NULL) AS rows_without_facility,
        (SELECT count(*) FROM payment_summary) AS summary_rows,
        (SELECT count(*) FROM unrouted_summary_rows) AS unrouted_rows,
        (SELECT count(*) FROM district_report) AS district_lines,
        (SELECT count(*) FROM representative_report) AS representative_lines,
        (SELECT count(*) FROM report_files WHERE audience = 'district') AS district_files,
        (SELECT count(*) FROM report_files WHERE audience <> 'district') AS representative_files
)
SELECT
    (SELECT yearmon FROM latest_common_snapshot) AS yearmon,
    '20130731180000' AS folder,
    rows_loaded > 0 AND facility_warnings = 0 AS gate_passed,
    *
FROM counts
