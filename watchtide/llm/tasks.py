"""Helpers for running NumPy and Arrow kernels on size-bounded batches in Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.session import defaults, set_defaults
from watchtide.sources.scratch import materialize
from watchtide.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Processing a text batch takes about 20 times its size in memory.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_CLEANUP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_VALUES_PER_BLOCK = 4096


def make_batch_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to batches of its input columns."""

    def apply(*batches: pa.Array) -> pa.Array:
        return kernel(*batches)

    _apply_batch_settings(spark)
    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` to the Arrow record batches of each partition."""
    _apply_batch_settings(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def map_whole_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches sorted by a numeric key, never splitting a group across batches.

    A single kernel call can process thousands of small groups. The caller must bound the group size.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        buffered, buffered_key = [], None
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start or (buffered and buffered_key != keys[-1]):
                yield kernel(
                    pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered = [*buffered, batch.slice(last_group_start)]
            buffered_key = keys[-1]
        if buffered:
            yield kernel(pa.concat_batches(buffered))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_groups, schema
    )


def sum_over_tasks(
    df: DataFrame, kernel: Callable[[Batches], np.ndarray], zeros: np.ndarray
) -> np.ndarray:
    """Sum the arrays that ``kernel`` returns for each partition, using the shape and dtype of ``zeros``.

    The arrays are split into blocks and reduced on the executors, so only the total is collected to the driver.
    """
    dtype = zeros.dtype

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(blocks), pa.int64()), "values": values}
        )

    def compute_blocks(batches: Batches) -> Batches:
        flat = kernel(batches).astype(dtype, copy=False).ravel()
        blocks = (
            (start, flat[start : start + _VALUES_PER_BLOCK])
            for start in range(0, len(flat), _VALUES_PER_BLOCK)
        )
        yield to_record_batch({start: block for start, block in blocks if block.any()})

    def sum_blocks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values(), strict=True):
                sums[start] = sums.get(start, 0) + np.frombuffer(values, dtype)
        yield to_record_batch(sums)

    schema = "start bigint, values binary"
    total = zeros.flatten()
    with defaults(df.sparkSession, _CLEANUP_SETTINGS):
        blocks = map_batches(
            map_batches(df, compute_blocks, schema).repartition("start"),
            sum_blocks,
            schema,
        ).collect()
    for start, values in blocks:
        total[start : start + _VALUES_PER_BLOCK] = np.frombuffer(values, dtype)
    return total.reshape(zeros.shape)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files, so a long job retains only one step's files at a time."""
    with defaults(df.sparkSession, _CLEANUP_SETTINGS):
        return materialize(df)


def _apply_batch_settings(spark: SparkSession) -> None:
    ship_package(spark)
    set_defaults(spark, _BATCH_SETTINGS)
