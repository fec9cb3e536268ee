"""Skew handling for rows partitioned by a hash key, ``draw``, when many rows share the same key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.joins import semi_join, anti_join
from ratingloom.operators.ordering import with_row_number
from ratingloom.runtime import materialize

MAX_ROWS_PER_DRAW = 64


def crowded_draws(df: DataFrame) -> DataFrame:
    """Return the skewed ``draw`` values: those shared by more than ``MAX_ROWS_PER_DRAW`` rows."""
    return (
        df.groupBy("draw")
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_DRAW)
        .select("draw")
    )


def rehash_skewed_draws(
    df: DataFrame, skewed_keys_df: DataFrame, *content_columns: str
) -> DataFrame:
    """Return all rows of ``df``, salting each ``draw`` found in ``skewed_keys_df`` to give the row its own key.

    The new key is a hash of the old key, ``content_columns`` and the row number among rows with the same values.
    It is independent of the input partitioning and is materialised, so retried tasks see the same keys.
    """
    skewed_keys_df = materialize(skewed_keys_df, "crowded-draws")
    key_columns = {
        "draw": F.xxhash64("draw", *content_columns),
        "place": F.monotonically_increasing_id(),
    }
    skewed_df = materialize(
        semi_join(df, skewed_keys_df, "draw").withColumns(key_columns), "alike"
    )
    numbered_df = with_row_number(skewed_df, ["place"], within=["draw"], name="number")
    salted_df = numbered_df.withColumn("draw", F.xxhash64("draw", "number")).drop(
        "place", "number"
    )
    return anti_join(df, skewed_keys_df, "draw").unionByName(salted_df)
