"""Test the corpus queries on populated and empty tables, and the pipeline end to end."""

import re
from collections import Counter
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, plan_of, collect_tuples
from watchtide.llm import bpe, line_dedup, queries, queries_sql
from watchtide.operators import skew
from watchtide.session import run_concurrently, defaults

JOBS = [
    corpus_pipeline.run,
    queries.best_fit_packing,
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.token_counts,
    queries.url_verdicts,
    queries.substring_dedup,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.line_dedup,
]


@pytest.fixture
def plans_of(spark, data_root, monkeypatch):
    """Return a function that runs jobs on the smallest corpus and collects the plans of their writes and results."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        write_plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_plans(jobs: list) -> str:
        results = run_concurrently(
            spark, *(partial(job, spark, str(data_root / "sf0.001")) for job in jobs)
        )
        assert write_plans
        return "\n".join([*write_plans, *map(plan_of, results)])

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return collect_plans


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=["lines", "quality"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{medium_dir}/documents.parquet'"
    )
    result = query(spark, medium_dir)
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(collect_tuples(result), expected.fetchall())


def test_empty_tables_return_no_rows(spark, medium_dir, tmp_path):
    for table in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{medium_dir}/{table}").empty_table(), tmp_path / table
        )
    results = run_concurrently(
        spark,
        *(
            partial(lambda job: job(spark, str(tmp_path)).collect(), job)
            for job in JOBS
        ),
    )
    assert results == [[]] * len(JOBS)


def test_plans_have_no_cartesian_or_nested_loop_joins(plans_of):
    assert not re.findall("Cartesian|NestedLoop", plans_of(JOBS))


def test_url_and_quality_verdicts_run_entirely_in_jvm(plans_of):
    assert not re.findall(
        "Python|Arrow|Pandas|RDD",
        plans_of([queries.url_verdicts, queries.quality_verdicts]),
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way_of_joining(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with shuffle joins as if the corpus exceeded every broadcast threshold."""
    settings = {}
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(line_dedup, "MAX_BROADCAST_KEYS", -1)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with defaults(spark, settings):
        yield


def test_packed_tokens_reflect_every_pipeline_stage(
    spark, tmp_path, either_way_of_joining
):
    footer = "the same footer on every page"
    passage = random_text(11, 60)
    long_text = random_text(12, 3000)
    cases = {
        1: (f"{random_text(21, 30)} {passage}\n{footer}",) * 2,
        2: ("too short to keep", None),
        3: (f"{random_text(23, 30)}\n{footer}", random_text(23, 30)),
        4: (long_text,) * 2,
        5: (long_text.replace(" ", "  ", 1), None),
        6: (
            f"{random_text(26, 30)} {passage} {random_text(27, 30)}",
            f"{random_text(26, 30)} {random_text(27, 30)}",
        ),
    }
    rows = [*edge_case_rows(), *((doc_id, text) for doc_id, (text, _) in cases.items())]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
    expected_rows = {
        row for row in edge_case_rows() if len((row[1] or "").split()) >= 20
    }
    expected_rows |= {(doc_id, text) for doc_id, (_, text) in cases.items() if text}
    encoded = bpe.encode(
        documents(spark, expected_rows),
        queries.get_tokenizer_path(queries.WORD_TOKENIZER),
    ).collect()
    tokens = {
        i: b"".join(row.ids for row in packed if row.doc_id == i)
        for i in Counter(row.doc_id for row in packed)
    }
    assert tokens == {
        doc_id: ids + queries.END_ID.to_bytes(4, "little") for doc_id, ids in encoded
    }
