"""Tests for drafting records for codes missing from the master tables. All names are fictional."""

from feeledger.queries import screening
from tests.support import worked_example
from tests.support.tables import (
    assert_tables_equal,
    row_multiset,
    run_reference_query,
    write_inputs,
)


def test_draft_requires_mutually_most_frequent_code_and_name_in_multiple_files(
    spark, tmp_path
):
    cases = [
        ("payee", "77", "高橋　三郎", "ab"),
        ("payee", "77", "高橋四郎", "ab"),
        ("payee", "78", "one file only", "aaa"),
        ("payee", "1", "山田太郎", "abc"),
        ("payee", "79", "山田 太郎", "ab"),
        ("payee", "5", "deleted but listed", "ab"),
        ("payee", "80", " ", "ab"),
        ("facility", "09001", "病院", "abb"),
        ("facility", "09002", "%", "ab"),
        ("facility", "09003", "%", "ab"),
        ("facility", "03", "みなと", "ab"),
    ]
    payment_rows = [
        {
            f"{entity}_code": code,
            f"{entity}_name": name,
            "source_file": source_file,
            "amount": "10",
        }
        for entity, code, name, source_files in cases
        for source_file in source_files
    ]
    data_dir = write_inputs(
        tmp_path, {**worked_example.tables(), "raw_payments": payment_rows}
    )
    drafts_df = screening.draft_missing_master_records(spark, data_dir)
    assert sorted(row_multiset(drafts_df).elements()) == [
        ("facility", "03", "みなと", 2, 2, 20, 1),
        ("facility", "09001", "病院", 3, 2, 30, 3),
        ("facility", "09002", "%", 2, 2, 20, 0),
        ("payee", "000077", "高橋三郎", 2, 2, 20, 1),
    ]
    assert_tables_equal(
        drafts_df, run_reference_query(data_dir, "draft_missing_master_records")
    )
