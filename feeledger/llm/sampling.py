"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from feeledger.llm.steps import encode_utf8
from feeledger.operators.joins import with_group_aggregates
from feeledger.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of examples and total text bytes held in memory during training."""

    examples: int = 6_000
    text_bytes: int = 24 << 20


def sample_labelled_examples(
    examples: DataFrame, label_col: str, limits: SampleLimits, stratified: bool = False
) -> tuple[list[bytes], list]:
    """Sample full binary texts and their labels by hash, independently of partitioning.

    Rows with no text or label are skipped, as are texts that would exceed the byte limit. Examples
    are deduplicated so that a large group of duplicates cannot dominate the sample. If
    ``stratified``, each label gets roughly the same number of examples, subject to availability.
    """
    hashed_examples = (
        examples.select(
            encode_utf8("text").alias("text"), col(label_col).alias("label")
        )
        .filter("length(text) > 0 AND label IS NOT NULL")
        .withColumn("draw", xxhash64("text", "label"))
    )
    with scratch_scope(examples.sparkSession):
        sizes = materialize(
            hashed_examples.selectExpr(
                "draw", "label", "length(text) AS size"
            ).distinct()
        )
        sizes_with_counts = with_group_aggregates(
            sizes, ["label"], count("*").alias("n_rows")
        )
        sort_key = (col("draw") / 2.0**63 + 1) * (col("n_rows") if stratified else 1)
        candidates = (
            sizes_with_counts.orderBy(sort_key, "draw")
            .select("draw", "size")
            .take(limits.examples)
        )
    selected_hashes = []
    remaining_bytes = limits.text_bytes
    for example_hash, size in candidates:
        if size <= remaining_bytes:
            selected_hashes.append(example_hash)
            remaining_bytes -= size
    if not selected_hashes:
        return [], []
    sample = hashed_examples.filter(
        f"draw IN ({', '.join(map(str, selected_hashes))})"
    ).dropDuplicates(["draw"])
    table = sample.toArrow().sort_by("draw")
    return table["text"].to_pylist(), table["label"].to_pylist()
