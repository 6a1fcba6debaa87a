"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14


def distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a string column. Values are hashed first because the sketch ignores ''."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_PRECISION
    )
