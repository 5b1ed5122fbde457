"""Tests for connected components, checked against a brute-force reference implementation."""

from collections import Counter

import pytest

from feeledger.operators.components import with_component
from feeledger.queries.screening import payee_duplicate_clusters
from feeledger.queries.summaries import facility_networks
from tests.support.brute_force import find_connected_components
from tests.support.tables import (
    row_multiset,
    run_reference_query,
    make_df,
    records,
    run_sql,
)


def test_finds_components_for_long_chain_star_and_isolated_node(spark):
    chain_edges = [(n + offset, n) for n in range(150) for offset in (0, 1)]
    star_edges = [(n, -1) for n in range(1000, 1500)]
    edges_df = make_df(spark, "item int, link int", chain_edges + star_edges)
    nodes_df = (
        edges_df.select("item").distinct().union(make_df(spark, "item int", [(9999,)]))
    )
    component_sizes = row_multiset(
        with_component(nodes_df, edges_df, "item", "link"), "component"
    )
    assert sorted(component_sizes.values()) == [1, 151, 500]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_payee_clusters_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges, active_ids = [], set()
    for row in records(run_sql(data_dir, "FROM payee_master WHERE payee_id <> ''")):
        normalised_names = [
            (row[key] or "").translate({0x20: None, 0x3000: None})
            for key in ("name", "kana")
        ]
        match_keys = [
            ("id", row["payee_id"]),
            ("code", row["code"]),
            ("name", *normalised_names),
        ]
        edges += [(row["payee_id"], key) for key in match_keys if all(key)]
        if not row["deleted_on"]:
            active_ids.add(row["payee_id"])
    assert row_multiset(payee_duplicate_clusters(spark, data_dir)) == Counter(
        (member, min(ids), len(ids), len(ids & active_ids))
        for ids, _ in find_connected_components(edges)
        for member in ids
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_facility_networks_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    payments = row_multiset(
        run_reference_query(data_dir, "enrich_by_code"), "fm_code", "pm_code", "row_id"
    )
    payment_counts = Counter(
        (facility, payee) for facility, payee, _ in payments if facility and payee
    )
    assert row_multiset(facility_networks(spark, data_dir)) == Counter(
        (member, min(facilities), len(facilities), len(payees))
        for facilities, payees in find_connected_components(
            pair for pair, n in payment_counts.items() if n >= 2
        )
        for member in facilities
    )
