"""Tests for the predefined corpus queries and the pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

import corpus_pipeline
from feeledger.llm import queries, statements
from feeledger.sources.scratch import materialize
from tests.llm import test_simhash, test_suffix_dedup
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support.tables import assert_tables_equal, row_multiset

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")


def rewrite_tables(source_dir: str, output_dir: Path, transform) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        transformed = pa.Table.from_pylist(transform(table.to_pylist()), table.schema)
        pq.write_table(transformed, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_texts(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return rewrite_tables(small_dir, tmp_path_factory.mktemp("empty"), lambda rows: [])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["benchmark_contamination", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(query(spark, medium_dir), conn.sql(sql).to_arrow_table())


def test_fingerprints_are_sixteen_hex_digits(spark, small_dir):
    rows = read_texts(small_dir)
    expected = Counter(
        (doc_id, f"{test_simhash.fingerprint(text):016x}") for doc_id, text in rows
    )
    assert (
        row_multiset(
            queries.simhash_components(spark, small_dir), "doc_id", "fingerprint"
        )
        == expected
    )


def test_byte_span_digests_match_brute_force(spark, small_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in test_suffix_dedup.compute_expected(
            read_texts(small_dir), 100
        )
    )
    assert row_multiset(queries.repeated_byte_spans(spark, small_dir)) == expected


def test_shards_contain_all_documents_and_are_balanced_by_size(spark, medium_dir):
    shards_df = queries.document_shards(spark, medium_dir)
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in read_texts(medium_dir)]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert row_multiset(shards_df, "doc_id", "size", "text_crc32") == expected
    shard_sizes = dict(shards_df.groupBy("shard").sum("size").collect())
    doc_sizes = [row[1] for row in expected]
    assert all(
        abs(shard_sizes[shard] - sum(doc_sizes) / 24) <= max(doc_sizes)
        for shard in range(24)
    )


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path, query, table, is_right
):
    result_df = materialize(query(spark, medium_dir))
    held_out_df = result_df.filter("held_out").join(
        queries.read_table(spark, medium_dir, table), "doc_id"
    )
    assert held_out_df.filter(is_right).count() >= 0.97 * held_out_df.count() > 100

    def corrupt_held_out_labels(rows: list[dict]) -> list[dict]:
        held_out_mask = [
            zlib.crc32(str(row.get("doc_id")).encode()) % 3 == 1 for row in rows
        ]
        corrupt_labels = {"quality": 0, "lang": "xx"}
        return [
            row | corrupt_labels if is_held_out else row
            for row, is_held_out in zip(rows, held_out_mask)
        ]

    assert row_multiset(
        query(spark, rewrite_tables(medium_dir, tmp_path, corrupt_held_out_labels))
    ) == row_multiset(result_df)


def test_url_verdicts_use_matching_rule_or_fall_back_to_model(spark, small_dir):
    verdicts = queries.url_verdicts(spark, small_dir).collect()
    urls = dict(
        queries.read_table(spark, small_dir, "pages").select("page_id", "url").collect()
    )
    verdict_by_rule = {
        host + path: verdict for verdict, host, path in queries.URL_RULES
    }
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        assert (row.host, row.path) == urlsplit(urls[row.page_id])[1:3]
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_chance > 0.5 else "allow"
        )


def assert_valid_packing(packed_df: DataFrame, rows: list[tuple]) -> None:
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected[
                doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece)
            ] += 1
    packed_table = packed_df.toArrow()
    assert (
        row_multiset(packed_table, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = Counter()
    placements = row_multiset(packed_table, "sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements.elements()):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length


def test_packed_pieces_match_reference_tokenizer(spark, small_dir):
    assert_valid_packing(
        queries.packed_documents(spark, small_dir), read_texts(small_dir)
    )


def test_final_stage_packs_all_edge_case_rows(spark, small_dir):
    assert_valid_packing(
        corpus_pipeline.pack(spark, documents(spark, make_edge_case_rows()), small_dir),
        make_edge_case_rows(),
    )


def test_sharding_assigns_slots_to_edge_case_rows_and_treats_null_text_as_empty(
    spark, tmp_path
):
    documents(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shards = queries.document_shards(spark, str(tmp_path)).toArrow()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert row_multiset(shards, "doc_id", "size", "text_crc32") == expected
    slots = (
        (shard, slot)
        for (shard,), n in row_multiset(shards, "shard").items()
        for slot in range(n)
    )
    assert row_multiset(shards, "shard", "slot") == Counter(slots)


def test_queries_do_not_truncate_very_long_texts(spark, tmp_path):
    passage = prose(1, 80)
    benchmark_text = prose(2, 12)
    n_words = 400_000
    rows = [(1, passage), (2, f"{prose(3, n_words)} {passage} {benchmark_text}")]
    data_dir = str(tmp_path)
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [7], "text": [benchmark_text]}),
        f"{data_dir}/benchmark.parquet",
    )

    spans_df = queries.repeated_byte_spans(spark, data_dir)
    assert row_multiset(spans_df, "doc_id", "n_removed") == Counter(
        [(1, 0), (2, len(passage.encode()))]
    )
    passages_df = queries.deduplicated_passages(spark, data_dir)
    assert row_multiset(passages_df, "doc_id", "removed_words") == Counter(
        [(1, 0), (2, 80)]
    )
    hits = row_multiset(
        queries.benchmark_contamination(spark, data_dir), "doc_id", "n_words", "n_hit"
    )
    assert hits == Counter([(1, 80, 0), (2, n_words + 92, 12)])
    expected = Counter(
        (doc_id, f"{test_simhash.fingerprint(text):016x}") for doc_id, text in rows
    )
    assert (
        row_multiset(
            queries.simhash_components(spark, data_dir), "doc_id", "fingerprint"
        )
        == expected
    )
    assert_valid_packing(queries.packed_documents(spark, data_dir), rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.repeated_byte_spans,
        queries.document_shards,
        queries.deduplicated_passages,
        queries.quality_scores,
        queries.url_verdicts,
        queries.packed_documents,
        queries.benchmark_contamination,
        queries.nearest_embeddings,
        queries.document_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_reduces_corpus_and_pipeline_packs_remaining_documents(
    spark, medium_dir
):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, medium_dir))
        chars_before, chars_after = (
            df.agg(F.sum("n_chars")).first()[0] for df in (docs_df, output_df)
        )
        assert (
            output_df.dtypes == docs_df.dtypes
            and 0.7 * chars_before < chars_after < chars_before
        )
        assert output_df.filter("n_chars != length(text)").isEmpty()
        docs_df = output_df
    packed_df = corpus_pipeline.run(spark, medium_dir)
    pieces_df = queries.tokenize_and_chunk(docs_df)
    assert row_multiset(
        packed_df.drop("ids_crc32", "sequence_id", "offset")
    ) == row_multiset(pieces_df)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES[:-1]).values())
def test_stage_preserves_all_columns_of_edge_case_rows(spark, small_dir, stage):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumn("odd.name", create_map(lit(1), lit(2)))
    output_df = materialize(stage(spark, docs_df, small_dir))
    assert output_df.dtypes == docs_df.dtypes and not output_df.isEmpty()
    assert row_multiset(output_df) <= row_multiset(docs_df)
