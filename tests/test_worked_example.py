"""Tests for the pipeline's business rules, using an example with hand-calculated results."""

from collections import Counter

import pytest

from feeledger.errors import NoSnapshotError
from feeledger.plans import linking, reports, routing
from feeledger.plans.summary import summarise
from tests.support.tables import row_multiset

OUTCOME_COLUMNS = ("payee_status", "pm_code", "facility_status", "fm_code")
LINE_COLUMNS = ("category", "payee_code", "payee_name", "facility_code", "department")
METRIC_COLUMNS = ("payment_count", "total_amount", "facility_count")


def collect_outcomes(resolved_df):
    return {
        row_id: tuple(outcome)
        for row_id, *outcome in row_multiset(resolved_df, "row_id", *OUTCOME_COLUMNS)
    }


def test_payments_are_linked_by_code_and_then_by_unique_name(example):
    assert collect_outcomes(example.resolved) == {
        0: ("code", "000001", "code", "01001"),
        1: ("code", "000001", "code", "01002"),
        2: ("code", "000001", "code", "01001"),
        3: ("name", "000002", "name", "02001"),
        4: ("name", "000002", "ambiguous", None),
        5: ("ambiguous", None, "code", "01001"),
        6: ("code", "000003", "code", "01001"),
        7: ("code", "000004", "code", "01002"),
        8: ("not_found", None, "not_found", None),
        9: ("code", "000002", "code", "02001"),
        10: ("code", "000002", "code", "02001"),
        11: ("not_found", None, "name", "03"),
        12: ("code", "000001", "ambiguous", None),
        13: ("code", "000001", "not_found", None),
        14: ("code", "000001", "name", "01001"),
    }


def test_link_rules_keep_facility_code_match_and_match_names_literally(example):
    rules = linking.LinkRules(keep_code_match=True, literal_names=True)
    outcomes = collect_outcomes(
        linking.resolve(example.payments, example.masters, rules)
    )
    assert outcomes[4] == ("name", "000002", "code", "01001")
    assert outcomes[12] == outcomes[14] == ("code", "000001", "not_found", None)


def test_summary_and_reports(example):
    assert row_multiset(example.summary, *LINE_COLUMNS, *METRIC_COLUMNS) == Counter(
        [
            ("C1", "000001", "山田 太郎", "01001", "D3", 2, 30000, 2),
            ("C1", "000001", "山田 太郎", "01002", "D2", 2, 30000, 2),
            ("C1", "000002", "佐藤 花子", "02001", "D2", 2, 30000, 1),
            ("C1", None, "鈴木一郎", "01001", None, 1, 4000, 1),
            ("C1", None, "高橋三郎", "03", None, 1, 600, 1),
            ("C2", "000001", "山田 太郎", "01001", "D3", 2, 5000, 1),
            ("C2", "000003", "鈴木 一郎", "01001", "D1", 2, 3000, 2),
            ("C2", "000004", "鈴木 一郎", "01002", "D2", 2, 3000, 2),
            (None, "000002", "佐藤 花子", "02001", "D2", 1, 500, None),
        ]
    )
    assert example.snapshot.yearmon == "201305"
    manifest_df = reports.manifest(example.summary, example.snapshot)
    assert {row.file_name: row.n_lines for row in manifest_df.collect()} == {
        "Area_1-East-K1.xlsx": 4,
        "Area_1-West-K2.xlsx": 1,
        "Area_1-East-K1-Rep_One.xlsx": 2,
        "Area_1-East-K1-Rep_Two.xlsx": 2,
        "Area_1-West-K2-Rep_Three.xlsx": 2,
    }
    unrouted_df = routing.find_unrouted_lines(example.summary, example.snapshot)
    assert set(row_multiset(unrouted_df, "total_amount", "reason")) == {
        (600, "no_territory"),
        (500, "no_audience"),
    }


def test_grouping_by_code_separates_same_name_payees(example):
    summary_df = summarise(example.resolved, identity=["category", "payee_code"])
    same_name_df = summary_df.filter("payee_name = '鈴木 一郎'")
    assert set(row_multiset(same_name_df, *METRIC_COLUMNS)) == {
        (1, 1000, 1),
        (1, 2000, 1),
    }


def test_missing_or_malformed_snapshot_month_raises_clear_error(example):
    territory_df = example.table("territory")
    staff_df = example.table("staff")
    with pytest.raises(NoSnapshotError, match="201304"):
        routing.Snapshot.latest(territory_df, staff_df, "201304")
    with pytest.raises(ValueError, match="yyyyMM"):
        routing.Snapshot.latest(territory_df, staff_df, "2013-07")
