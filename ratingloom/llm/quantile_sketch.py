"""A mergeable quantile sketch stored as DataFrame rows: DDSketch (Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets of geometrically increasing width. Sketches merge by
summing their counts, so the result is independent of partitioning, and the size of a sketch depends
on the range of the values rather than their number.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch the non-null values of ``value_col``, grouped by ``keys``, as rows of ``bucket`` and ``count``."""
    value = F.col(value_col)
    bucket = F.when(
        value > 0, F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and one column per named quantile (0 to 1), accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    ranked = sketches.withColumn(
        "rank",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )
    estimates = [
        F.min(F.when(F.col("rank") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
