"""Detect and mask credentials in text.

A single Aho-Corasick pass searches for the keywords of all rules. A rule's regex is evaluated
only where one of its keywords starts, and the checksum is then validated if the rule has one.
The automaton treats all hexadecimal digits as the same symbol, so a keyword of N zeros matches
any N-digit number.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from string import hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feeledger.llm.arrays import iter_row_batches, append_columns
from feeledger.llm.checksums import (
    has_crc32_ending,
    passes_bech32,
    passes_luhn,
    passes_mod97,
)
from feeledger.llm.steps import select_id_and_text, encode_utf8

_FINDINGS_SCHEMA = (
    "doc_id long, secrets array<struct<kind: string, start: long, end: long, "
    "value_start: long, value_end: long>>"
)
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        **dict.fromkeys(("start", "end", "value_start", "value_end"), pa.int64()),
    }
)

_NORMALIZATION_TABLE = bytes.maketrans(
    hexdigits.encode(), b"0" * len(hexdigits)
).lower()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Attributes:
        keywords: every match must start with one of these. Keywords are case-insensitive and
            treat all hexadecimal digits as equivalent.
        pattern: an ASCII regex. The named group ``value`` captures the secret value; without
            that group, the whole match is used.
        min_length: minimum length of the secret value, in characters.
        checksum: optional function that validates the secret value.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None

    def __post_init__(self) -> None:
        if not self.keywords or not all(self.keywords):
            raise ValueError(
                f"The rule for {self.kind} needs keywords that are not empty"
            )

    def accepts(self, value: str) -> bool:
        """Return whether a matched value passes the length and checksum checks."""
        return len(value) >= self.min_length and (
            not self.checksum or self.checksum(value)
        )


# Secrets detected by pattern alone.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]+", min_length=24),
)

# Published formats that can be validated by checksum.
CHECKSUM_RULES = (
    SecretRule(
        "crc_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(gh[pousr]|npm)_[0-9A-Za-z]{36}\b",
        checksum=has_crc32_ending,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[0-9A-Z]{58}\b",
        checksum=passes_bech32,
    ),
    SecretRule(
        "card",
        ("000000000", "0000 0000", "0000-0000"),
        r"(?<![\w.-])([2-6]\d{3}([ -]?)\d{4}\2\d{4}\2\d{4}|3[47]\d\d([ -]?)\d{6}\3\d{5})\b(?!-\d)",
        checksum=passes_luhn,
    ),
    SecretRule(
        "iban",
        ("IBAN",),
        r"(?i:iban):? *(?P<value>[A-Z]{2}\d\d([0-9A-Z]{11,30}|( [0-9A-Z]{4}){2,7}( \d{1,3})?))\b",
        min_length=15,
        checksum=passes_mod97,
    ),
)

RULES = (*BASE_RULES, *CHECKSUM_RULES)


class _Finding(NamedTuple):
    """Byte offsets of a match and its secret value, plus the index of the matching rule."""

    start: int
    rule: int
    end: int
    value_start: int
    value_end: int


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and its ``secrets``, sorted by start offset, then rule order.

    Each secret has a ``kind``, the ``start`` and ``end`` of the match, and the ``value_start`` and
    ``value_end`` of the secret value. Offsets are in code points, zero-based and end-exclusive.
    Each rule finds its leftmost non-overlapping matches, then drops those that fail validation.
    Matches from different rules may overlap.

    Null and empty texts have no secrets. Rows are scanned independently, including those with null
    or duplicate ids, and empty input returns no rows. No shuffle is needed. Each text is scanned
    in full by a single task, with time and memory linear in its length.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _SecretScanner(rules)
        for batch, texts in iter_row_batches(batches, size=1 << 20):
            spans = [
                _to_code_point_spans(text, scanner.findings(text), rules)
                for text in texts
            ]
            yield append_columns(batch, secrets=pa.array(spans, pa.list_(_SECRET_TYPE)))

    return select_id_and_text(docs).mapInArrow(scan_batches, _FINDINGS_SCHEMA)


def mask_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret value in ``text`` with ``[kind]``, preserving all other columns.

    Overlapping secrets share the mask of the first one, with ties broken by rule order. Null text
    stays null. See :func:`find_secrets` for matching behavior.
    """

    @arrow_udf("binary")
    def mask_texts(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(rules)
        contents = (text.as_py() for text in texts)
        results = [
            text and _mask_findings(text, scanner.findings(text), rules)
            for text in contents
        ]
        return pa.array(results, pa.binary())

    return docs.withColumn("text", mask_texts(encode_utf8("text")).cast("string"))


class _SecretScanner:
    """Keyword automaton and regexes for a set of rules, compiled within a task."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        rules_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            # Hits are ordered by end offset, so truncate a rule's keywords to the same length.
            keywords = [_normalize_text(keyword.encode()) for keyword in rule.keywords]
            for keyword in keywords:
                rules_by_keyword[keyword[: min(map(len, keywords))]].add(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def findings(self, text: bytes) -> list[_Finding]:
        """Return the validated matches in a text, sorted by start offset, then rule order."""
        results, next_start = [], [0] * len(self._rules)
        for last_pos, (length, rule_ids) in (
            self._automaton.iter(_normalize_text(text)) if self._rules else ()
        ):
            start = last_pos + 1 - length
            for rule_id in rule_ids:
                match = start >= next_start[rule_id] and self._patterns[rule_id].match(
                    text, start
                )
                if match:
                    next_start[rule_id], group = match.end(), match.re.groupindex.get(
                        "value", 0
                    )
                    if self._rules[rule_id].accepts(
                        match[group].decode(errors="replace")
                    ):
                        results.append(
                            _Finding(start, rule_id, match.end(), *match.span(group))
                        )
        return sorted(results)


def _normalize_text(text: bytes) -> str:
    """Lowercase text and map hex digits to 0 for the automaton, with one character per byte."""
    return text.translate(_NORMALIZATION_TABLE).decode("latin-1")


def _to_code_point_spans(
    text: bytes, findings: Sequence[_Finding], rules: Sequence[SecretRule]
) -> list[tuple]:
    spans = [
        (rules[rule_id].kind, (start, *rest)) for start, rule_id, *rest in findings
    ]
    offsets = sorted({0}.union(*(bounds for _, bounds in spans)))
    parts = (
        text[low:high].translate(None, _CONTINUATION_BYTES)
        for low, high in pairwise(offsets)
    )
    code_point_offsets = dict(zip(offsets, accumulate(map(len, parts), initial=0)))
    return [(kind, *map(code_point_offsets.get, bounds)) for kind, bounds in spans]


def _mask_findings(
    text: bytes, findings: Sequence[_Finding], rules: Sequence[SecretRule]
) -> bytes:
    parts, cursor = [], 0
    for start, rule_id, end in sorted(
        (f.value_start, f.rule, f.value_end) for f in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{rules[rule_id].kind}]".encode()]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])
