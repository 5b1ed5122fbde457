"""Tests for connected components, block splitting and checkpoint cleanup."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, least, lit

from feeledger.llm.clusters import EDGE_SCHEMA, components, group_into_blocks
from tests.llm.brute_force import groups
from tests.support.tables import session_settings


@pytest.mark.parametrize("task_links", [20, 10_000])
def test_components_of_chain_star_and_random_graphs(spark, task_links):
    rng = random.Random(1)
    edges = {(node, node + 1) for node in range(150)} | {
        (200, node) for node in range(200, 260)
    }
    edges |= {(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)}
    expected = groups(range(400), lambda a, b: (a, b) in edges or (b, a) in edges)
    roots = dict(
        components(
            spark.createDataFrame(list(edges), EDGE_SCHEMA), task_links
        ).collect()
    )
    assert (
        groups(range(400), lambda a, b: roots.get(a, a) == roots.get(b, b)) == expected
    )


def test_large_group_is_split_into_blocks_without_data_loss(spark):
    members_df = spark.range(3_000).withColumn("bucket", least(col("id") % 6, lit(3)))
    blocks = group_into_blocks(members_df, ["bucket"], col("id"), 100).collect()
    assert max(len(block["items"]) for block in blocks) < 150
    assert sorted(item for block in blocks for item in block["items"]) == list(
        range(3_000)
    )


def test_checkpoint_dir_retains_only_final_result(spark, tmp_path):
    edges_df = spark.createDataFrame([(1, 2), (2, 3)], EDGE_SCHEMA)
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs):
        with session_settings(spark, {"spark.checkpoint.dir": tmp_path.as_uri()}):
            roots_df = components(edges_df)
    result_dirs = {Path(urlparse(uri).path).parent for uri in roots_df.inputFiles()}
    assert result_dirs == set(tmp_path.glob("*/*"))
    assert dict(roots_df.collect()) == {2: 1, 3: 1}
