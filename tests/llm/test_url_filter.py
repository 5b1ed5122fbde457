"""Tests for URL rules, hostname segmentation and naive Bayes. All URLs are synthetic."""

import random
from collections import Counter
from math import exp, log

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, concat, lit

from feeledger.llm import queries, url_filter
from feeledger.llm.queries import URL_RULES
from feeledger.llm.url_filter import (
    count_words,
    judge_urls,
    extract_page_text,
    segment_names,
    train_url_model,
)
from tests.llm.corpus import prose
from tests.llm.test_classifiers import junk
from tests.support.tables import make_arrow_table, row_multiset, make_df

WORD_COUNTS = {
    "best": 50,
    "casino": 9,
    "win": 30,
    "wins": 8,
    "garden": 20,
    "news": 40,
    "test": 60,
}
WORD_COUNTS |= {"be": 90, "in": 200, "no": 120, "as": 150, "den": 5, "new": 70, "s": 3}

EXAMPLES = [
    ("http://casino-win.test/best", True, ["casino", "win", "test", "/best"]),
    ("http://casinowins.test/1", True, ["casino", "wins", "test"]),
    *[("http://gardennews.test/best", False, ["garden", "news", "test", "/best"])] * 3,
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return make_df(spark, "word string, count bigint", list(WORD_COUNTS.items()))


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [row[:2] for row in EXAMPLES] + [(None, True), ("http://news.test/", None)]
    return train_url_model(
        make_df(spark, "url string, blocked boolean", rows), vocabulary
    )


def run_url_filter(spark, urls: list, model) -> list:
    pages = make_df(spark, "page_id bigint, url string", list(enumerate(urls)))
    pages = pages.withColumns(
        {name: lit(1) for name in ("host", "name", "token", "verdict")}
    )
    return judge_urls(pages, URL_RULES, model).orderBy("page_id").collect()


def test_viterbi_finds_most_likely_segmentation(spark, vocabulary, as_if_large):
    def list_splits(name: str) -> list[list[str]]:
        ends = range(1, len(name) + 1)
        return [
            [name[:end], *rest] for end in ends for rest in list_splits(name[end:])
        ] or [[]]

    def log_likelihood(words: list[str]) -> float:
        total = sum(WORD_COUNTS.values()) + 1
        return sum(
            log(WORD_COUNTS.get(word, 0.1 ** len(word)) / total) for word in words
        )

    names = ["bestcasinowins", "gardennews", "xqcasinozz", "q", "gärdenwin"]
    names_df = make_df(
        spark, "name string", [(name,) for name in [*names, *names, "", None]]
    )
    actual = dict(segment_names(names_df, vocabulary).collect())
    assert actual == {
        name: max(list_splits(name), key=log_likelihood) for name in names
    }
    assert actual["bestcasinowins"] == ["best", "casino", "wins"]


def test_naive_bayes_classifies_unseen_hosts(spark, model):
    blocked, allowed = (
        Counter(
            token
            for _, is_blocked, tokens in EXAMPLES
            if is_blocked == label
            for token in tokens
        )
        for label in (True, False)
    )
    smoothing = 1 / (blocked.total() + allowed.total())
    log_odds = log(3 / 4) + sum(
        log(
            (blocked[token] / blocked.total() + smoothing)
            / (allowed[token] / allowed.total() + smoothing)
        )
        for token in ("win", "best", "casino", "test", "/best")
    )
    spam, benign = run_url_filter(
        spark, ["http://winbestcasino.test/best", "http://newsgarden.test"], model
    )
    assert spam.block_chance == pytest.approx(1 / (1 + exp(-log_odds)))
    assert (spam.verdict, benign.verdict) == ("block", "allow")


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = {
        "HTTP://WWW.Example.COM/en/X?a=/b": (
            "www.example.com",
            "/en/X",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://casinowin.example.com/EN/": ("casinowin.example.com", "/EN/", "com/"),
        "x://net/es/a://b\n": ("net", "/es/a://b\n", "net/es/"),
        "http://example.com": ("example.com", "", None),
        "http://É.example.net:80/fr/": ("É.example.net:80", "/fr/", None),
        "http://example.net?/fr/": ("example.net", "", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        f"http://{'ab' * 3_000}/": ("ab" * 3_000, "/", None),
    }
    rows = run_url_filter(spark, list(cases), model)
    assert [(row.host, row.path, row.rule) for row in rows] == list(cases.values())
    assert [row.page_id for row in rows if row.verdict != "allow"] == [1, 4]


def test_long_urls_are_classified_without_truncation(spark, model):
    benign_url = f"http://{'gardennews' * 2_000}"
    urls = [
        benign_url,
        benign_url + "casinowins" * 10_000,
        f"http://{'1234567.' * 250_000}casinowins",
    ]
    rows = run_url_filter(spark, urls, model)
    assert [row.verdict for row in rows] == ["allow", "block", "block"]
    assert [f"http://{row.host}" for row in rows] == urls


def test_classifies_duplicate_rows_and_null_ids(spark, model):
    rows = [(None, "http://casinowin.test/")] * 2 + [(1, "http://news.test/")] * 2
    actual = judge_urls(make_df(spark, "page_id bigint, url string", rows), [], model)
    assert row_multiset(actual, "page_id", "verdict") == {
        (None, "block"): 2,
        (1, "allow"): 2,
    }


def test_extracts_word_counts_and_visible_text_from_pages(spark):
    rows = [
        ("http://free-Bets.test/", "<p class='x'>Bets &amp; bets</p>"),
        (None, None),
    ]
    pages = make_df(
        spark, "url string, html string", [*rows, ("http://alphabets.test/", "")]
    )
    assert dict(count_words(pages).collect()) == {"free": 1, "bets": 3}
    hidden_html = lit("<SCRIPT>x='</p>'</script><!-- <b>y --><style>z")
    texts = pages.select(extract_page_text(concat("html", hidden_html))).collect()
    assert [text for (text,) in texts] == ["Bets bets", None, ""]


def test_segmentation_has_no_word_length_limit(spark):
    long = "abcdefghijklmnopqrstuvwxyz"
    longer = "abcdefghijklmnopqrstuvwxyzäöü" * 9
    counts = make_df(
        spark, "word string, count bigint", [(long, 1_000), (longer, 1), ("win", 5)]
    )
    expected = [[long], ["win", longer, "win"], [long[:13], "win"], ["q" * 60]]
    names_df = make_df(spark, "name string", [("".join(words),) for words in expected])
    assert sorted(
        row.words for row in segment_names(names_df, counts).collect()
    ) == sorted(expected)


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory):
    """Write a crawl whose unique hostnames concatenate words correlated with page quality."""
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("crawl")
    words_by_label = [prose(seed, 10).replace(".", "").split() for seed in (1, 2)]
    pages = []
    for page_id in range(300):
        words = rng.sample(words_by_label[page_id % 3 > 0], 4)
        make_text = (junk, prose)[page_id % 3 > 0]
        html = f"<h1>{' '.join(words)}</h1><p>{make_text(1_000 + page_id, 80)}</p>"
        pages.append((page_id, f"http://{''.join(words)}.test/", html))
    tables = {
        "pages": ("page_id bigint, url string, html string", pages),
        "documents": (
            "doc_id bigint, text string",
            [(n, (junk, prose)[n % 3 > 0](n, 60)) for n in range(240)],
        ),
        "labels": (
            "doc_id bigint, quality int",
            [(n, int(n % 3 > 0)) for n in range(240)],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def test_model_trained_on_page_text_labels_generalizes_to_unseen_hosts(
    spark, crawl_dir
):
    metrics = queries.evaluate_url_model(spark, crawl_dir).first()
    assert (
        metrics.n_to_block > 20 and metrics.precision >= 0.8 and metrics.recall >= 0.9
    )


def test_recall_on_unseen_hosts_is_low_without_segmentation(
    spark, crawl_dir, monkeypatch
):
    def skip_segmentation(names, _):
        return names.select("name", array("name").alias("words")).distinct()

    monkeypatch.setattr(url_filter, "segment_names", skip_segmentation)
    metrics = queries.evaluate_url_model(spark, crawl_dir).first()
    assert metrics.recall < 0.2
