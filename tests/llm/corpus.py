"""Small test corpora. All texts are synthetic, including the deliberate edge cases."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "others version result node count host kept spans dropped copy row ids length piece words a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS ",
    "  It's  they'LL ''s ?'re 'tis\r\n\r\nend  ",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ ẞ ǅ ﬁn \u0301 Привет",
    "no\u00a0break \u00a0 wide\u3000 space \u2028 next\u0085 line \x1c\x1f \u200b\ufeff",
    "数据处理 データ 😀👩\u200d👩\u200d👧 ٣٤٥ ½² 12345 \U0010ffff\x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41> x</w> ▁ ▁▁ a▁ b",
    "a" * 301 + " " * 37 + "ab" * 24 + " " + "!" * 47,
]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds have no word sequence in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return edge-case (ID, text) rows, including very long texts, a duplicate row, an ID with two texts and a null ID."""
    texts = [*EDGE_CASE_TEXTS, random_text(9000, 30_000), "x" * 100_000]
    dup_row = (first_id - 1, random_text(9001, 70))
    id_cases = [
        dup_row,
        dup_row,
        (first_id - 2, random_text(9002, 60)),
        (first_id - 2, "other text"),
        (None, random_text(9003, 60)),
    ]
    return [*enumerate(texts, first_id), *id_cases]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (ID, text[, source]) rows, adding columns with conflicting names."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in full_rows],
        DOCUMENT_SCHEMA,
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
