"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

import logging
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from watchtide.session import is_local
from watchtide.sources.files import Folder, generate_unique_name

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach. Only a local session may go without the setting."""
    sc = spark.sparkContext
    location = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not location:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        location = tempfile.mkdtemp(prefix="watchtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(location)
    return Folder(spark, location)


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for one run's tables or model."""
    location = shared_folder(spark).path(generate_unique_name(label))
    log.info("writing %s to %s", label, location)
    return location


def temporary_workspace(spark: SparkSession, label: str) -> str:
    """Like ``new_workspace``, but create the directory and register it for deletion on application exit."""
    folder = shared_folder(spark)
    name = generate_unique_name(label)
    folder.create(name)
    folder.remove_own_at_exit(name)
    return folder.path(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back. The files are deleted on application exit.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics,
    so it only broadcasts the result if it is small.
    """
    location = temporary_workspace(rows.sparkSession, "rows")
    rows.write.mode("append").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute named aggregates over all its rows in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return result_df, observation.get
