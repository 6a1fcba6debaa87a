"""Test URL rule matching, language model scores against a reference implementation, and accuracy on unseen hosts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset
from watchtide.llm.queries import URL_RULES
from watchtide.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

# Synthetic URLs, each mapped to its expected host, path and matching rule.
CASES = {
    "https://a.org/x": ("a.org", "/x", "org/"),
    "https://org/": ("org", "/", "org/"),
    "https://a.org": ("a.org", "", None),
    "https://a.org?q=/x": ("a.org", "", None),
    "https://borg/x": ("borg", "/x", None),
    "HTTP://WWW.Example.ORG/es/1#top": ("www.example.org", "/es/1", "example.org/es/"),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/"),
    "http://example.org/en/17?next=http://b.com/fr/": (
        "example.org",
        "/en/17",
        "example.org/en/1",
    ),
    "http://É.com/fr/\n😀": ("É.com", "/fr/\n😀", "com/fr/"),
    "://b.com/de/" + "ab" * 20_000: ("b.com", "/de/" + "ab" * 20_000, "com/de/"),
    "http://b.com:80/de/": ("b.com:80", "/de/", None),
    "b.com/de/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}
VERDICT_BY_RULE = {rule.host + rule.path: rule.verdict for rule in URL_RULES}


def pages(spark, urls: list, ids: list | None = None):
    table = pa.table(
        {"page_id": ids or range(len(urls)), "url": pa.array(urls, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def char_ngrams(url: str) -> list[str]:
    return [f"\x02\x02\x02\x02{url}\x03"[i : i + 5] for i in range(len(url) + 1)]


def ngram_log_probs(urls: list[str], query_ngrams: set[str]) -> dict[str, float]:
    next_char_counts = defaultdict(Counter)
    log_probs = {}
    for ngram in (ngram for url in urls for ngram in char_ngrams(url)):
        for start in range(5):
            next_char_counts[ngram[start:4]][ngram[4]] += 1
    for ngram in query_ngrams:
        prob = 1 / 256
        for counts in filter(
            None, (next_char_counts[ngram[start:4]] for start in range(4, -1, -1))
        ):
            prob = (counts[ngram[4]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs[ngram] = math.log(prob)
    return log_probs


def test_rules_and_scores_for_edge_case_urls(spark):
    urls = [*CASES, "https://a.org/x", "https://org/"]
    ids = [*range(len(CASES)), 0, None]
    result = filter_urls(pages(spark, urls, ids), URL_RULES).collect()
    assert Counter(row[:4] for row in result) == Counter(
        (i, *CASES[url]) for i, url in zip(ids, urls, strict=True)
    )
    train_labels = {
        url: VERDICT_BY_RULE[case[2]]
        for url, case in CASES.items()
        if case[2] and zlib.crc32(url.encode()) % 5
    }
    query_ngrams = {ngram for url in CASES for ngram in char_ngrams(url or "")}
    allow_lm, block_lm = (
        ngram_log_probs(
            [url for url in train_labels if train_labels[url] == v], query_ngrams
        )
        for v in (ALLOW, BLOCK)
    )
    for row in result:
        url_ngrams = char_ngrams(urls[ids.index(row.page_id)] or "")
        assert row.score == pytest.approx(
            sum(block_lm[ngram] - allow_lm[ngram] for ngram in url_ngrams)
            / len(url_ngrams)
        )
        assert row.verdict == VERDICT_BY_RULE.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )


def test_classifier_generalizes_to_unseen_hosts(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["garden", "history", "recipe"],
        BLOCK: ["casino", "jackpot", "pills"],
    }
    hosts = [
        ("good.test", ALLOW),
        ("bad.test", BLOCK),
        ("new.test", ALLOW),
        ("new.test", BLOCK),
    ] * 100
    urls = [
        f"http://{host}/{'-'.join(rng.choices(topics[v], k=6))}/{rng.randrange(999)}"
        for host, v in hosts
    ]
    result = filter_urls(
        pages(spark, urls),
        [Rule(ALLOW, "good.test", "/"), Rule(BLOCK, "bad.test", "/")],
    ).collect()
    assert (
        sum(row.verdict == hosts[row.page_id][1] for row in result if row.rule is None)
        >= 195
    )


def test_allows_unmatched_urls_when_training_data_has_one_class(spark):
    urls = [
        f"http://b.com/{language}/{i}" for language in ("de", "it") for i in range(20)
    ]
    verdicts_df = filter_urls(pages(spark, urls), URL_RULES).select("rule", "verdict")
    assert to_multiset(verdicts_df) == {("com/de/", BLOCK): 20, (None, ALLOW): 20}
