"""Tests that substring and similarity joins exactly match a brute-force all-pairs comparison."""

from collections import Counter
from fnmatch import fnmatchcase
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import split

from feeledger.operators.similarity import find_jaccard_pairs, find_one_edit_pairs
from feeledger.operators.substring import substring_join
from tests.support.brute_force import edit_distance
from tests.support.tables import row_multiset, make_df


def make_string_df(spark, col_name, values):
    return make_df(spark, f"{col_name} string", [(value,) for value in values])


def words(seed, alphabet, lengths, count):
    rng = Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def contains(text, pattern, wildcards):
    if not wildcards:
        return pattern is not None and pattern in text
    like_to_glob = {"%": "*", "_": "?", "*": "[*]", "?": "[?]", "[": "[[]"}
    return fnmatchcase(
        text, f"*{(pattern or '').translate(str.maketrans(like_to_glob))}*"
    )


def check_substring_join(spark, patterns, texts, wildcards=True):
    pairs_df = substring_join(
        make_string_df(spark, "pattern", patterns),
        "pattern",
        make_string_df(spark, "text", texts),
        "text",
        wildcards=wildcards,
    )
    assert row_multiset(pairs_df, "pattern", "text") == Counter(
        (pattern, text)
        for pattern, text in product(set(patterns), texts)
        if text is not None and contains(text, pattern, wildcards)
    )


@pytest.mark.parametrize("wildcards", [True, False])
def test_substring_join_handles_special_characters(spark, wildcards):
    texts = words(1, "aab𠮷%_\\\n.(*[$?", range(25), 150)
    substrings = [
        text[start : start + 3 + start * 4] for text in texts[:40] for start in range(4)
    ]
    patterns = (
        words(2, "ab𠮷%%_\\\n.(*[$?", range(6), 300)
        + substrings
        + [None, "%", "___", "%_%"]
    )
    check_substring_join(spark, patterns, texts + texts[:5] + [None], wildcards)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(texts=st.lists(st.text(max_size=12), min_size=30, max_size=60))
def test_substring_join_handles_arbitrary_text(spark, texts):
    patterns = [
        f"{text[:1]}{infix}{text[2:]}"
        for text in texts
        for infix in ("", "_", "%", text[1:2])
    ]
    check_substring_join(spark, patterns, texts)


def test_long_texts_and_patterns_are_matched_without_truncation(spark):
    [long_text] = words(3, "山田川𠮷", [3000], 1)
    patterns = [
        long_text[5:],
        long_text[5:-1] + "x",
        long_text[-9:],
        f"{long_text[:20]}%{long_text[-20:]}",
        "a%" * 60 + "b",
    ]
    check_substring_join(spark, patterns, [long_text, long_text[:-1], "b" + "a" * 200])


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("either_plan")
def test_one_edit_pairs(spark):
    left = words(4, "a𠮷𠮹山", range(1, 6), 150)
    right = words(5, "a𠮷𠮹山", range(1, 6), 150)
    pairs_df = find_one_edit_pairs(
        make_string_df(spark, "a", left + [None]),
        "a",
        make_string_df(spark, "b", right),
        "b",
    )
    assert row_multiset(pairs_df, "a", "b") == {
        p: 1 for p in product(left, right) if edit_distance(*p) == 1
    }


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("threshold", [0.6, 0.75, 1.0])
def test_jaccard_pairs_across_set_sizes(spark, threshold):
    rng, token_sets = Random(6), {}
    for size in (1, 2, 3, 4, 7, 12, 22, 27, 45, 52, 120, 140):
        tokens = [str(token) for token in rng.sample(range(size * 3), size)]
        for variant in range(6):
            sampled_tokens = rng.sample(tokens, size - rng.randint(0, size // 4))
            token_sets[f"{size}-{variant}"] = set(sampled_tokens) | (
                {"common"} if variant % 2 else set()
            )
    df = make_df(
        spark,
        "label string, line string",
        [(k, " ".join(v)) for k, v in token_sets.items()],
    )
    df = df.select("label", split("line", " ").alias("tokens"))
    all_pairs = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in combinations(sorted(token_sets), 2)
    ]
    expected = Counter(pair for pair in all_pairs if pair[2] >= threshold)
    assert (
        expected
        and row_multiset(find_jaccard_pairs(df, "label", "tokens", threshold))
        == expected
    )
