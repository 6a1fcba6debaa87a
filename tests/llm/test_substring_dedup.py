"""Test substring deduplication on handwritten cases and against a brute-force window and paragraph comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    ascii_lower,
    min_component_ids,
    edge_case_rows,
    random_text,
    words_of,
)
from tests.support import to_multiset
from watchtide.llm import paragraphs
from watchtide.llm.substring_dedup import dedup_substrings, drop_repeated_passages


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if pos in positions else old for pos, old in enumerate(text.split(" "))
    )


def expected_remaining_words(rows: list[tuple]) -> dict[int, list[str]]:
    first_doc_ids = {}
    removed = {doc_id: set() for doc_id, _ in rows}
    paragraph_rows = []
    for doc_id, text in sorted(rows):
        words, start = words_of(ascii_lower(text)), 0
        for pos in range(len(words) - 49):
            if first_doc_ids.setdefault(tuple(words[pos : pos + 50]), doc_id) < doc_id:
                removed[doc_id].update(range(pos, pos + 50))
        for line in map(words_of, ascii_lower(text).split("\n")):
            if len(line) >= 5:
                shingles = {tuple(line[i : i + 5]) for i in range(len(line) - 4)}
                paragraph_rows.append(
                    (doc_id, range(start, start + len(line)), shingles)
                )
            start += len(line)
    ids, spans, shingle_sets = zip(*paragraph_rows, strict=True)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    for doc_id, span, min_id in zip(
        ids, spans, min_component_ids(ids, edges), strict=True
    ):
        removed[doc_id].update(span if min_id < doc_id else ())
    return {
        i: [word for pos, word in enumerate(words_of(text)) if pos not in removed[i]]
        for i, text in rows
    }


def test_removes_repeated_passages_and_preserves_other_text(spark):
    passage = random_text(1, 50)
    short_passage = random_text(2, 49)
    paragraph = random_text(3, 90)
    cases = [
        (1, f"First {passage} and {short_passage} end.\n{paragraph}", None),
        (2, f" Before  {passage.replace('e', 'E')}\tafter. ", " Before after. "),
        (3, f"Only {short_passage} words.", None),
        (4, f"Title\n{replace_words(paragraph, 45)}\nFooter", "Title\nFooter"),
        (5, "Split " + passage.replace(" ", "\n", 3) + " up", "Split"),
        (5, "Split " + passage.replace(" ", "\n", 25) + " up", "Split\nup"),
        (6, passage, ""),
        (6, passage, ""),
        (6, random_text(6, 80), None),
        (7, f"{random_text(7, 60)}\n{random_text(7, 60)}", None),
        (None, passage, None),
        *((doc_id, text, None) for doc_id, text in edge_case_rows()),
        (8, f"{random_text(8, 30_000)} {passage}", random_text(8, 30_000)),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    result = drop_repeated_passages(docs)
    expected = [
        (i, old, len(old or "") or None) if new is None else (i, new, len(new))
        for i, old, new in cases
    ]
    assert result.columns == docs.columns
    assert to_multiset(result.select("doc_id", "text", "n_chars")) == Counter(expected)


def test_removes_short_duplicate_paragraphs(spark):
    medium = random_text(1, 30)
    short = random_text(2, 8)
    one_shingle = random_text(3, 5)
    no_shingle = random_text(4, 4)
    cases = [
        (1, f"{medium}\n{short}\n{one_shingle}\n{one_shingle}\n{no_shingle}", None),
        (2, f"Title\n{replace_words(medium, 29)}\nFooter", "Title\nFooter"),
        (3, f"Title\n{short} more", "Title"),
        (4, f"{one_shingle}\n{no_shingle}", no_shingle),
        (5, replace_words(medium, 15), None),
    ]
    result = dedup_substrings(documents(spark, [case[:2] for case in cases])).collect()
    assert {row.doc_id: row.text for row in result} == {
        i: old if new is None else new for i, old, new in cases
    }


def test_large_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "TILE_SHINGLES", 1500)
    rng, texts = random.Random(0), [random_text(seed, 120) for seed in range(1, 4)]
    for i in range(150):
        texts.append(
            replace_words(
                rng.choice(texts),
                *rng.sample(range(120), rng.randint(0, 4)),
                word=f"w{i % 9}",
            )
        )
    texts += [
        f"{random_text(100 + i, i)} {random_text(99, 60)} {random_text(200 + i, i % 5)}"
        for i in range(40)
    ]
    rng.shuffle(texts)
    rows = [
        (i, f"{random_text(1000 + i, i % 70)}\n{text}") for i, text in enumerate(texts)
    ]
    result = dedup_substrings(documents(spark, rows)).collect()
    assert {
        row.doc_id: words_of(row.text) for row in result
    } == expected_remaining_words(rows)
    for row in result:
        num_removed = len(words_of(rows[row.doc_id][1])) - len(words_of(row.text))
        assert (
            row.n_removed_words == sum(span.size for span in row.removed) == num_removed
        )


@pytest.mark.parametrize("similarity", [0.05, 0.5, 0.8, 1.0])
def test_banding_uses_fewest_bands_that_meet_target_recall(similarity):
    banding = paragraphs.Banding.tuned(similarity, 0.999)
    assert (
        banding._replace(bands=banding.bands - 1).recall(similarity)
        < 0.999
        <= banding.recall(similarity)
    )
