"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Empty input produces empty output; see each
operator's docstring for null and duplicate handling. Very long texts are never truncated for
evaluation: a single task reads the full text, and the final stage splits it into chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from feeledger.llm import queries
from feeledger.llm.decontamination import drop_contaminated
from feeledger.llm.packing import pack_best_fit
from feeledger.llm.paragraph_dedup import remove_duplicate_passages
from feeledger.llm.quality import drop_low_quality
from feeledger.llm.simhash import drop_near_duplicates
from feeledger.llm.steps import stored_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality(docs, queries.get_quality_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars``, and drop documents that lose all words."""
    deduped_df = remove_duplicate_passages(docs).filter(
        r"removed_words = 0 OR text RLIKE '\\S'"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("removed_words") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts never match."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed chunks with their token IDs and positions. Null text yields one EOS token."""
    chunks = queries.tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_best_fit(chunks, queries.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(
        queries.read_table(spark, sf_dir, "documents"), PIPELINE_STAGES, sf_dir
    )


@stored_result
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Return the last stage's output. Once it is written, the previous stage's is deleted."""
    *upstream, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _run_stages(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )
