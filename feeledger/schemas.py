"""Input table schemas and column groups shared across jobs."""

# The nine fields of a payment row, in worksheet order (columns A to I).
CELL_COLUMNS = (
    "payee_code",
    "payee_name",
    "facility_code",
    "facility_name",
    "department",
    "title",
    "category",
    "amount",
    "reported_count",
)

# Columns that identify a payment row and trace it to its source file and worksheet row.
LINEAGE_COLUMNS = ("row_id", "source_file", "sheet_row")

PAYMENT_COLUMNS = (*LINEAGE_COLUMNS, *CELL_COLUMNS)

FACILITY_FIELDS = (
    "code_prefix",
    "code_suffix",
    "name",
    "alt_name",
    "kana",
    "deleted_on",
)

_CELLS_SCHEMA = ", ".join(f"{column} string" for column in CELL_COLUMNS)
_FACILITY_SCHEMA = (
    "facility_id bigint, code_prefix string, code_suffix string, name string, "
    "alt_name string, kana string, deleted_on int"
)

INPUT_SCHEMAS = {
    "raw_payments": (
        "row_id bigint, source_file string, sheet_row int, submitted_at timestamp, "
        f"received_at timestamp, {_CELLS_SCHEMA}"
    ),
    "payment_workbooks": "source_file string, received_at timestamp, content binary",
    "payee_master": "payee_id string, code string, name string, kana string, deleted_on int",
    "facility_master": _FACILITY_SCHEMA,
    "territory": "yearmon string, facility_code string, area_code string, position_code string",
    "staff": (
        "yearmon string, area_code string, position_code string, employee_name string, "
        "area_name string, branch_name string, district_name string"
    ),
    "report_templates": "template_name string, content binary",
    "payment_corrections": (
        "change_id bigint, changed_at timestamp, change_kind string, row_id bigint, "
        f"urgent string, {_CELLS_SCHEMA}"
    ),
    "facility_edits": f"edit_id bigint, edited_at timestamp, {_FACILITY_SCHEMA}",
    "match_reviews": (
        "review_id bigint, raised_at timestamp, entity string, typed_name string, "
        "master_name string, is_match boolean"
    ),
}
