"""Small synthetic test corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row text_hash size key range fingerprint node root start end lines rank score content "
    "label draw handle block"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate random sentences. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoprstuéß"
    words = ("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}{tag}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: null IDs and texts, blank and very long texts, duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "One"),
        (9005, "ÉCOLE école\u3000全角 😀 a\x00b\x0bc"),
        (None, None),
        (None, prose(9006, 70)),
        (None, prose(9007, 70)),
        (9007, prose(9007, 70)),
        (9008, prose(9008, 70)),
        (9008, prose(9008, 70)),
        (9009, prose(9009, 70)),
        (9009, prose(9010, 70)),
        (-5, prose(9011, 70)),
        (2**62, prose(9011, 70)),
        (9012, prose(9012, 40_000)),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and ``CLASHING_NAMES`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit(f"own {name}") for name in CLASHING_NAMES}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)
