"""Test URL rule matching, scores against a reference model, and verdicts for URLs that match no rule."""

import random
from collections import Counter, defaultdict
from math import log
from statistics import mean

import pytest
from pyspark.sql import functions as F

from syncline.llm.queries import URL_RULES
from syncline.llm.url_filter import ALLOW, BLOCK, VERDICTS, UrlRule, classify_urls
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def make_pages_df(spark, rows):
    return make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def char_ngrams(text):
    padded = b"\xff" * 4 + text.encode() + b"\xff"
    return [padded[i : i + 5] for i in range(len(padded) - 4)]


def fit_reference_model(texts):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in char_ngrams(text)):
        for start in range(5):
            counts_by_context[ngram[start:4]][ngram[4]] += 1

    def log_probability(ngram):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[ngram[start:4]] for start in range(4, -1, -1))
        ):
            probability = (counts[ngram[4]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return log(probability)

    return log_probability


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "é" * 100_000
    cases = [
        (
            "https://A.Example.COM/en/x?y=/z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/#top",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/a://b", "example.com", "/EN/a://b", "com/", ALLOW),
        ("://net/fr/\n", "net", "/fr/\n", "net/fr/", BLOCK),
        (f"http://É.com{long_path}", "É.com", long_path, "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        *((url, "", "", None, None) for url in (None, "", "example.com/en/")),
    ]
    cases_with_ids = [*enumerate(cases), (None, cases[0]), (1, cases[1])]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(n, case[0]) for n, case in cases_with_ids]),
        "host",
        "verdict",
        "key",
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    expected = sort_rows((n, *case[1:]) for n, case in cases_with_ids)
    assert (
        collect_sorted_rows(
            classified_df, "page_id", "host", "path", "rule", rule_verdict
        )
        == expected
    )
    assert set(collect_sorted_rows(classified_df, "verdict")) == {(ALLOW,), (BLOCK,)}


def test_unmatched_urls_get_verdict_of_similar_urls(spark):
    rng = random.Random(1)

    def make_url(is_spam, domain):
        name = (
            "-".join(rng.choices(["win", "casino", "free", "xxx", "bets"], k=3))
            if is_spam
            else words(rng, 1)[0]
        )
        return f"https://{name}.{domain}/{rng.randrange(999)}"

    urls = [make_url(n % 2, "org") for n in range(200)] + [
        make_url(n % 2, ["com", "net"][n % 2]) for n in range(800)
    ]
    classified_df = classify_urls(
        make_pages_df(spark, list(enumerate(urls))),
        [UrlRule(ALLOW, "com"), UrlRule(BLOCK, "net")],
    )
    rows = classified_df.withColumn(
        "trains", ~F.col("held_out") & F.col("rule").isNotNull()
    ).collect()
    unmatched_rows = [row for row in rows if row.rule is None]
    assert (
        mean(row.verdict == (ALLOW, BLOCK)[row.page_id % 2] for row in unmatched_rows)
        >= 0.97
    )
    assert mean((row.p_block - row.page_id % 2) ** 2 for row in unmatched_rows) < 0.05

    allow_model, block_model = (
        fit_reference_model(
            r.host + r.path for r in rows if r.trains and r.verdict == v
        )
        for v in VERDICTS
    )
    for row in rows:
        assert row.score == pytest.approx(
            mean(
                allow_model(ngram) - block_model(ngram)
                for ngram in char_ngrams(row.host + row.path)
            )
        )


def test_models_are_confident_on_known_hosts_and_uncertain_on_unseen_hosts(spark):
    # Labels are independent of host names here, and the last 100 hosts are unlabelled.
    rng = random.Random(4)
    hosts = ["".join(words(rng, 4)) for _ in range(400)]
    rows = [
        (n, f"https://{host}.com/{rng.randrange(10**6)}")
        for n, host in enumerate(hosts)
        for _ in range(10)
    ]
    page_id = F.col("page_id")
    classified_rows = classify_urls(
        make_pages_df(spark, rows), [], F.when(page_id < 300, page_id % 2 == 1)
    ).collect()
    training_hosts = {
        row.host for row in classified_rows if row.page_id < 300 and not row.held_out
    }
    assert (
        mean(
            (row.p_block - row.page_id % 2) ** 2
            for row in classified_rows
            if row.held_out and row.host in training_hosts
        )
        < 0.1
    )
    assert (
        mean(
            (row.p_block - row.page_id % 2) ** 2
            for row in classified_rows
            if row.page_id >= 300
        )
        < 0.28
    )


def test_labels_train_models_and_rules_override_labels(spark):
    rng = random.Random(2)
    names = [
        (
            "-".join(rng.choices(["win", "casino", "bets"], k=3))
            if n % 2
            else words(rng, 1)[0]
        )
        for n in range(600)
    ]
    urls = [
        "https://a.org/",
        "https://b.org/",
        *(f"https://{name}.com/{rng.randrange(999)}" for name in names),
    ]
    page_id = F.col("page_id")
    is_blocked = F.when(page_id < 500, page_id % 2 == 1)
    rows = classify_urls(
        make_pages_df(spark, list(enumerate(urls))),
        [UrlRule(BLOCK, "a.org")],
        is_blocked,
    ).collect()
    mismatched_ids = [
        row.page_id for row in rows if row.verdict != (ALLOW, BLOCK)[row.page_id % 2]
    ]
    assert mismatched_ids == [row.page_id for row in rows if row.rule] == [0]


@pytest.mark.parametrize("start", ["?q=", "#", "?q=\n"])
def test_models_use_query_strings_and_fragments(spark, start):
    # The URLs are synthetic.
    rng = random.Random(3)
    suffixes = [
        "-".join(
            rng.choices(["win", "casino", "bets"], k=3) if n % 2 else words(rng, 2)
        )
        for n in range(600)
    ]
    urls = [
        f"https://example.com/go{start}{suffix}&n={rng.randrange(999)}"
        for suffix in suffixes
    ]
    page_id = F.col("page_id")
    classified_df = classify_urls(
        make_pages_df(spark, list(enumerate(urls))),
        [],
        F.when(page_id < 500, page_id % 2 == 1),
    )
    expected = [(n, "example.com", "/go", (ALLOW, BLOCK)[n % 2]) for n in range(600)]
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "verdict"
    ) == sort_rows(expected)


def test_rejects_rule_with_uppercase_host():
    with pytest.raises(ValueError, match="lower case"):
        UrlRule(BLOCK, "Example.com")


def test_unmatched_urls_are_allowed_without_training_data(spark):
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "https://example.org/")]), []
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict", "p_block") == [
        (None, ALLOW, None)
    ]


def test_empty_input(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).count() == 0
