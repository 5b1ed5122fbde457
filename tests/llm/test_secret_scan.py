"""Tests that keyword-anchored secret scanning matches a full regex scan.

All credentials and numbers here are synthetic or are published examples from a standard.
"""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from feeledger.llm import checksums, queries
from feeledger.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = (
    "password|PassWD|secret|ſecret|token|toKen|api_key|APIKEY|=|=|:| |  |\"|'|AKIA|akia|ABCDEFGH|"
    "0123456789ab|deadbeef|F|x|é|😀|\n|4111|1111| 1111|-1111"
).split("|")


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def run_secret_scan(spark, rows, rules=RULES):
    result = find_secrets(documents(spark, rows), rules).collect()
    return [(row.doc_id, tuple(secret[:3] for secret in row.secrets)) for row in result]


def make_random_documents(count):
    rng = random.Random(2)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 80)))) for n in range(count)
    ]


def crc_token(prefix, body):
    alphabet = digits + ascii_uppercase + ascii_lowercase
    checksum = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(alphabet[checksum // 62**n % 62] for n in reversed(range(6)))
    )


def test_base_rules_match_full_regex_scan(spark):
    rows = [
        *make_random_documents(4_000),
        (-1, "token:token : abcdefg"),
        *make_edge_case_rows(),
    ]
    expected = Counter((doc_id, find_base_spans(text)) for doc_id, text in rows)
    assert {kind for _, spans in expected for kind, *_ in spans} == set(REFERENCE_RULES)
    assert Counter(run_secret_scan(spark, rows, BASE_RULES)) == expected


def test_detection_requires_valid_checksum(spark):
    valid_secrets = {
        crc_token("ghp_", "MadeUpForThisTest" + "x" * 13): "crc_token",
        crc_token("npm_", "MadeUpForThisTest" + "y" * 13): "crc_token",
        "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX": "age_key",
        "4111 1111 1111 1111": "card",
        "5555-5555-5555-4444": "card",
        "378282246310005": "card",
        "IBAN: GB82 WEST 1234 5698 7654 32": "iban",
        "iban DE89370400440532013000": "iban",
    }
    invalid_secrets = [
        secret[:-1] + "78"[secret[-1] == "7"] for secret in valid_secrets
    ]
    rows = [
        (n, f"é {secret}, and on")
        for n, secret in enumerate([*valid_secrets, *invalid_secrets])
    ]
    expected = [
        ((kind, 2, 2 + len(secret)),) for secret, kind in valid_secrets.items()
    ] + [()] * len(valid_secrets)
    assert [spans for _, spans in sorted(run_secret_scan(spark, rows))] == expected


def test_bech32_examples():
    assert checksums.passes_bech32("A12UEL5L")
    assert checksums.passes_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not checksums.passes_bech32("A12UEL5M") and not checksums.passes_bech32(
        "x1b4n0q5v"
    )


def test_pattern_matches_only_at_keyword_positions(spark):
    rule = SecretRule("pin", ("pin-long", "in"), r"[a-z-]+\d{4}")
    actual = run_secret_scan(spark, [(1, "code1234 pin-long5678 in9999")], [rule])
    assert actual == [(1, (("pin", 9, 21), ("pin", 22, 28)))]
    assert run_secret_scan(spark, [(1, "token=abcdefg")], []) == [(1, ())]
    with pytest.raises(ValueError, match="keywords"):
        SecretRule("pin", (), r"\d{4}")


def test_masking_preserves_non_secret_text_and_columns(spark):
    text = f'é token = "{"ab12" * 10}", 4111111111111111 and {"f" * 24}.'
    docs_df = documents(spark, [(1, text), (2, None), (3, ""), (4, "password=short")])
    masked_df = mask_secrets(docs_df)
    assert masked_df.columns == docs_df.columns
    assert dict(masked_df.select("doc_id", "text").collect()) == {
        1: 'é token = "[assign]", [card] and [hex].',
        2: None,
        3: "",
        4: "password=short",
    }


def test_very_long_texts_and_empty_table(spark):
    rows = [(1, f"{prose(3, 50_000)} secret: hunter22 " * 12), (2, "0" * 2_000_000)]
    assert sorted(run_secret_scan(spark, rows)) == [
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    ]
    assert (
        run_secret_scan(spark, []) == []
        and mask_secrets(documents(spark, [])).isEmpty()
    )


def test_query_matches_full_regex_scan_on_sample_documents(spark, medium_dir):
    expected = set()
    for row in queries.read_table(spark, medium_dir, "documents").collect():
        spans = find_base_spans(row.text)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        expected.add(
            (
                row.doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = {
        (*row[:-1], ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)))
        for row in queries.report_document_secrets(spark, medium_dir).collect()
    }
    assert actual == expected and any(row[1] for row in actual)
