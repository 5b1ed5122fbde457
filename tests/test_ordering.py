"""Tests for row numbering, medians, ranking and pagination on groups that span many tasks."""

from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, nullif, row_number

from feeledger.operators import ordering
from tests.support.tables import row_multiset, make_df, get_physical_plan

RNG = Random(3)
ROWS = [
    (n, RNG.choice(["hot"] * 6 + [None, "warm", f"cold{n % 40}"]), RNG.randint(-20, 90))
    for n in range(600)
]


@pytest.fixture
def rows(spark, as_if_large):
    return make_df(spark, "id int, team string, score int", ROWS)


@pytest.mark.parametrize("keys", [["team"], []])
def test_number_rows_matches_window_row_number(rows, keys):
    rows = rows.select("team", nullif("score", lit(0)).alias("score"))
    order = ordering.nulls_last("score", "team")
    expected_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert row_multiset(ordering.number_rows(rows, keys, order, "n")) == row_multiset(
        expected_df
    )


def test_lower_median(rows):
    scores_by_team = {
        team: [score for _, row_team, score in ROWS if row_team == team]
        for _, team, _ in ROWS
    }
    expected = {
        (team, median_low(scores), len(scores)): 1
        for team, scores in scores_by_team.items()
    }
    assert row_multiset(ordering.lower_median(rows, ["team"], "score")) == expected


def test_top_ranks_keep_ties(rows):
    rank = F.rank().over(Window.partitionBy("team").orderBy(desc("score")))
    top_df = ordering.filter_top_ranks(rows, ["team"], "score", 5, "place")
    assert row_multiset(top_df) == row_multiset(
        rows.withColumn("place", rank).filter("place <= 5")
    )


def test_top_ranks_apply_group_limit_before_shuffle(spark):
    df = make_df(spark, "id int, team string, score int", ROWS)
    plan = get_physical_plan(
        ordering.filter_top_ranks(df, ["team"], "score", 5, "place")
    )
    assert "WindowGroupLimit" in plan and "5, Partial" in plan


@pytest.mark.parametrize("shallow_rows", [0, ordering.SHALLOW_ROWS])
def test_pagination_returns_each_row_once(rows, monkeypatch, shallow_rows):
    monkeypatch.setattr(ordering, "SHALLOW_ROWS", shallow_rows)
    pages = [
        ordering.page(rows, [desc("score"), "id"], n, 350).collect() for n in (1, 2, 3)
    ]
    assert list(map(len, pages)) == [350, 250, 0]
    actual = sorted(sum(pages, []), key=lambda row: row.row_no)
    assert [row.id for row in actual] == [
        n for n, _, _ in sorted(ROWS, key=lambda row: -row[2])
    ]
    assert {(row.total_rows, row.total_pages) for row in actual} == {(600, 2)}


def test_page_numbers_are_one_based(rows):
    with pytest.raises(ValueError):
        ordering.page(rows, ["id"], 0, 10)
