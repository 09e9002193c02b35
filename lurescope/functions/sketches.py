"""Approximate aggregations backed by fixed-size sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error below one percent.
_SKETCH_BITS = 14


def approx_distinct(value: Column) -> Column:
    """Estimate the distinct non-null count with HyperLogLog, capped at the non-null row count."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.least(
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS)), F.count(value)
    )
