"""Tests for cluster-scale behaviour, reproduced on small data by lowering Spark's size thresholds."""

import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, plan_of
from watchtide.operators import behaviour, maintenance
from watchtide.operators.skew import as_lookup
from watchtide.sources import scratch

NUM_ROWS = 60_000
SCALE_TEST_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def events(spark):
    """Yield skewed events where a third of the rows share the same ID, user, video, timestamp and date."""
    original_conf = {key: spark.conf.get(key) for key in SCALE_TEST_CONF}
    for key, value in SCALE_TEST_CONF.items():
        spark.conf.set(key, value)
    skewed_ids_df = spark.range(0, NUM_ROWS, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS n"
    )
    yield skewed_ids_df.selectExpr(
        *(
            f"CAST(n AS STRING) AS {name}"
            for name in ("event_id", "user_id", "content_id")
        ),
        "if(id % 10 = 0, 'view', 'like') AS action",
        "'web' AS platform",
        "'North' AS region",
        "sha1(CAST(id AS STRING)) AS session_id",
        "TIMESTAMP_NTZ '2024-01-01' + n * INTERVAL 10 SECONDS AS timestamp",
        "5 AS duration_seconds",
    ).withColumn("event_date", F.col("timestamp").cast("date"))
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def with_video_counts(events):
    return events.join(as_lookup(events.groupBy("content_id").count()), "content_id")


def attribution(events):
    return behaviour.interaction_attribution(
        events.withColumn("event_id", F.col("session_id"))
    )


@pytest.mark.parametrize(
    "job",
    [maintenance.dedup_events, behaviour.burst_users, attribution, with_video_counts],
)
def test_hot_join_key_triggers_skew_join(events, job):
    result = job(events)
    result.collect()
    assert "skew=true" in plan_of(result)


def test_skewed_date_partition_is_written_by_multiple_tasks(events, store):
    store.events.append(events)
    assert len(list_data_files(store.events.folder.path("event_date=2024-01-01"))) >= 6
    assert store.events.read().count() == NUM_ROWS


def test_materialize_writes_to_configured_shared_folder(spark):
    (file,) = scratch.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    configured_dir = (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert configured_dir.removeprefix("file:") in file


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.shared_folder(spark)
