"""Test quality metrics against reference counts, and host filtering on synthetic hosts."""

from collections import Counter

from tests.llm.corpus import documents, edge_case_rows, random_text, words_of
from tests.support import to_multiset
from watchtide.llm.quality import drop_low_quality, evaluate_quality

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_reference_counts(spark):
    phrase = random_text(1, 9)
    at_limit, over_limit = (
        f"{phrase} {random_text(2, num_filler_words)} {phrase}"
        for num_filler_words in (42, 41)
    )
    texts = [
        random_text(3, 19),
        random_text(3, 20),
        at_limit,
        over_limit,
        "a " * 8,
        "a " * 9,
        "a\n \nA\na\n \na \na",
        "#1 <b> $$",
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        (50, "ab c " * 4 + "a bc " * 4),
        (51, f"{random_text(4, 9000)}\n" * 2),
    ]
    assert [expected_metrics(0, text)[-1] for text in texts[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assert to_multiset(
        evaluate_quality(documents(spark, rows)).select(METRIC_COLUMNS)
    ) == Counter(expected_metrics(*row) for row in rows)


def test_rejects_host_with_high_failure_rate_only_given_enough_samples(spark):
    hosts = {f"good{i}": (60, 2 + i % 4) for i in range(30)} | {
        "spam": (10, 50),
        "unlucky": (1, 2),
        None: (3, 40),
    }
    rows = [
        (text, host)
        for host, (good, bad) in hosts.items()
        for text in [random_text(1, 25)] * good + ["short"] * bad
    ]
    docs = documents(spark, [(i, *row) for i, row in enumerate(rows)])
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("source")) == {
        (host,): good for host, (good, _) in hosts.items() if host != "spam"
    }


def test_filters_rows_by_text_regardless_of_id(spark):
    noisy_rows = [
        (1, " | ".join(words_of(random_text(1, 40)))),
        (2, "\n".join(f"menu\nmenu\n{i}" for i in range(10))),
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*edge_case_rows(), *noisy_rows, (None, None)])
    ).select("doc_id", "text")
    assert to_multiset(filtered_df) == Counter(
        row for row in edge_case_rows() if not expected_metrics(*row)[-1]
    )


def test_rejecting_host_keeps_duplicates_on_other_hosts(spark):
    good_rows = [(i, random_text(i, 25), f"good{i % 5}") for i in range(100)]
    spam_rows = [(i, "short", "spam") for i in range(100, 150)]
    duplicates = [
        (doc_id, random_text(200, 25), host)
        for doc_id in (200, None)
        for host in ("spam", "good0", None)
    ]
    docs = documents(spark, [*good_rows, *spam_rows, *duplicates])
    expected = [row for row in good_rows + duplicates if row[2] != "spam"]
    assert to_multiset(
        evaluate_quality(docs).filter("kept").select("doc_id")
    ) == Counter(row[:1] for row in expected)
    assert to_multiset(
        drop_low_quality(docs).select("doc_id", "text", "source")
    ) == Counter(expected)
