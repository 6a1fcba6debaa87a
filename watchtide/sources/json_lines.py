"""Message source for directories of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.times import to_utc_ntz


def read_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the UTF-8 files in a directory as one message per line.

    The topic partition and offset are null. ``msg_key`` is the file name and ``appended_at`` is the file's
    modification time, so a quarantined line can be traced to its source.
    """
    return spark.read.text(input_dir).select(
        F.lit(None).cast("bigint").alias("topic_partition"),
        F.lit(None).cast("bigint").alias("log_offset"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("appended_at"),
        F.col("_metadata.file_name").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
