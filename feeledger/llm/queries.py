"""Queries that run the corpus operators with production settings on a Parquet data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
    xxhash64,
)

from feeledger.llm.byte_tokenizers import ByteTokenizer
from feeledger.llm.decontamination import benchmark_overlap
from feeledger.llm.language import train_language_classifier
from feeledger.llm.packing import pack_best_fit
from feeledger.llm.paragraph_dedup import remove_duplicate_passages
from feeledger.llm.periodic_runs import RunRule, collapse_periodic_runs
from feeledger.llm.quality import QualityModel, train_quality_classifier
from feeledger.llm.secret_scan import BASE_RULES, find_secrets
from feeledger.llm.sharding import assign_shards
from feeledger.llm.simhash import simhash_groups
from feeledger.llm.steps import encode_utf8
from feeledger.llm.suffix_dedup import remove_repeated_spans
from feeledger.llm.token_alignment import align_tokens
from feeledger.llm.tokens import tokenize_into_pieces
from feeledger.llm.top_k import quantize, top_inner_products
from feeledger.llm.url_filter import (
    Rule,
    UrlModel,
    count_words,
    judge_urls,
    measure_url_model,
    extract_page_text,
    train_url_model,
    split_url,
)
from feeledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW_WORDS = 10
SEQUENCE_TOKENS = 2048

# Matches ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(key: Column | str = "doc_id") -> Column:
    """Return whether the row is in the holdout set, the third of keys excluded from training."""
    return (crc32(encode_utf8(key)) % 3).eqNullSafe(1)


def get_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def get_url_model(spark: SparkSession, data_dir: str) -> tuple[UrlModel, DataFrame]:
    """Train the URL classifier and return it with the examples from held-out hosts.

    A page is labelled as blocked if the quality classifier rejects its text, regardless of its URL.
    """
    pages = read_table(spark, data_dir, "pages")
    blocked = (
        get_quality_model(spark, data_dir).score(extract_page_text("html")) < 0.5
    ).alias("blocked")
    examples = materialize(pages.filter(isnotnull("html")).select("url", blocked))
    host, _ = split_url("url")
    model = train_url_model(examples.filter(~is_held_out(host)), count_words(pages))
    return model, examples.filter(is_held_out(host))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split the token ids into chunks that fit the sequence length."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", hex_fingerprint, "component_id")


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each 100-byte string and report removals per document."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards in hash order, with identical texts adjacent."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 8).alias("size"),
        crc32(coalesce(encode_utf8("text"), lit(b""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        records, ["text_hash", "doc_id"], col("size"), n_shards=24
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier passages, plus removal counts."""
    return remove_duplicate_passages(read_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        size("removed").cast("long").alias("removed_passages"),
        "removed_words",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = get_quality_model(spark, data_dir).score("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the URL classifier."""
    model, _ = get_url_model(spark, data_dir)
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, model)


def evaluate_url_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well URLs alone predict low-quality pages on held-out hosts."""
    model, holdout_examples = get_url_model(spark, data_dir)
    return measure_url_model(holdout_examples, model)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most 2048 tokens."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    checksummed_chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(checksummed_chunks, SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document fall in benchmark 10-grams, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark_overlap(docs, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on the non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_classifier(docs.filter(~is_held_out())).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repetitive run, and digests of its runs and text.

    The top run has the highest length-to-period ratio, with ties broken by earliest start and then
    smallest period. Its four columns are null if there are no runs. Null text is treated as empty.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_ratio, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return (
        collapse_periodic_runs(docs, RunRule(min_words=24, min_repeats=3))
        .withColumn("top", aggregate("runs", get("runs", 0), pick_more_repetitive))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "top.*",
            expr("1000 * top.length div top.period").alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2(normalized_text, 256).alias("collapsed_sha256"),
        )
    )


def report_tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level to SentencePiece token alignment and how typical it is."""
    byte_tokenizer, piece_tokenizer = (
        ByteTokenizer.load(spark, resolve_tokenizer_path(name, tokenizer_dir))
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    alignment = align_tokens(
        read_table(spark, data_dir, "documents"),
        byte_tokenizer,
        piece_tokenizer,
        by_word=True,
    )
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    digests = alignment.notation().select("row", digest.alias("groups_sha256"))
    return alignment.agreement().hint("merge").join(digests, "row").drop("row")


def report_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_span(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["start"], secret["end"])

    def format_spans(secrets: Column) -> Column:
        return array_join(transform(secrets, format_span), ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
