"""Reference SQL for the expected contents of published workbooks."""

from feeledger.queries.statements import inline_dependencies
from tests.support.tables import row_multiset

SHEET_ROWS_SQL = inline_dependencies("""
-- uses: report_order
SELECT * EXCLUDE (line_no), line_no + 1 AS sheet_row FROM report_order
""")

FILE_TOTALS_SQL = inline_dependencies("""
-- uses: recipient_lines
SELECT
    audience, area_code, position_code, branch_name, district_name,
    replace(arg_min(label, line_no), ' ', '_') || '.xlsx' AS base_name, count(*) AS n_lines,
    sum(payment_count)::BIGINT AS count_sum, sum(total_amount)::BIGINT AS amount_sum
FROM recipient_lines GROUP BY ALL
""")


def assert_report_rows_equal(actual, expected):
    """Compare rows on the expected columns only, since file names can vary."""
    assert len(expected) and row_multiset(
        actual, *expected.column_names
    ) == row_multiset(expected)
