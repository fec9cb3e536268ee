"""Tests for shuffle volume of stored rows during an incremental append."""

from pyspark.sql import functions as F

from ratingloom.plans import preparation
from ratingloom.runtime import materialize
from tests.support import physical_plan


def test_stored_rows_are_filtered_by_batch_day_with_broadcast_semi_join(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    log = spark.range(20_000).selectExpr(
        "xxhash64(id) AS book_id", "DATE'2024-01-01' + int(id % 2) AS batch_day"
    )
    incoming_df = materialize(log)
    stored_df = materialize(
        log.filter("day(batch_day) = 1").withColumn(
            "book_id_original", F.col("book_id")
        )
    )
    new_df = preparation._exclude_stored_rows(incoming_df, stored_df)
    semi_joins = [
        line for line in physical_plan(new_df).splitlines() if "LeftSemi" in line
    ]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)
    assert new_df.count() == 10_000
