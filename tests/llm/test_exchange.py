"""Tests for packet serialization round trips and key collision detection."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feeledger.llm.exchange import (
    find_key_collisions,
    from_planes,
    build_packets,
    to_planes,
    unpack_packets,
)

RECORD_DTYPE = np.dtype([("key", "<i8"), ("owner", "<u4")])

keys = st.sampled_from([0, 1, 256, -1, 2**62]) | st.integers(-(2**63), 2**63 - 1)
routed_records = st.lists(
    st.tuples(st.tuples(keys, st.integers(0, 2)), st.integers(0, 3))
)


@given(st.lists(routed_records, max_size=4))
def test_each_partition_receives_records_from_all_senders_in_order(senders):
    packet_batches = [
        build_packets(
            to_planes(np.array([record for record, _ in rows], RECORD_DTYPE)),
            np.array([partition for _, partition in rows], np.int64),
        )
        for rows in senders
    ]
    for partition in range(4):
        payloads = [
            payload
            for batch in packet_batches
            for target, payload in zip(*batch.columns)
            if target.as_py() == partition
        ]
        expected = [
            record for rows in senders for record, target in rows if target == partition
        ]
        assert (
            from_planes(
                unpack_packets(payloads, RECORD_DTYPE.itemsize), RECORD_DTYPE
            ).tolist()
            == expected
        )


def test_constant_bytes_are_sent_once():
    records = np.zeros(20_000, RECORD_DTYPE)
    records["key"], records["owner"] = np.arange(len(records)), 7
    [payload] = build_packets(to_planes(records), np.zeros(len(records), np.int64))[
        "records"
    ]
    assert len(payload.as_py()) < 2 * len(records) + 20
    assert np.array_equal(
        from_planes(unpack_packets([payload], RECORD_DTYPE.itemsize), RECORD_DTYPE),
        records,
    )


@pytest.mark.parametrize("owner", [None, "owner"])
def test_finds_key_collisions_within_and_across_tasks(spark, owner):
    hot_key_records = [(-1, n) for n in range(300)]
    uniform_records = [(n % 400, n % 3) for n in range(600)]
    records = [(999, 5), *hot_key_records, *uniform_records, (999, 5)]
    dtype = RECORD_DTYPE

    def extract_records(batches):
        for batch in batches:
            yield np.array(list(zip(*batch.to_pydict().values())), dtype)

    records_df = spark.createDataFrame(records, "key long, owner long")
    collisions = find_key_collisions(
        records_df, extract_records, dtype, len(records), owner
    ).collect()
    key_counts = Counter(key for key, _ in (set(records) if owner else records))
    assert set(map(tuple, collisions)) == {
        record for record in records if key_counts[record[0]] > 1
    }
