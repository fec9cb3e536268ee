"""Tests for the query plan properties that the library relies on for large and skewed inputs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratingloom.operators import joins
from ratingloom.operators.tiles import TILE_COLUMNS, assign_tiles
from ratingloom.plans.book_data import BookData
from ratingloom.queries import catalog, history
from ratingloom.queries.registry import named_queries, plain_sql
from ratingloom.runtime import (
    IterationCheckpointer,
    run_concurrently,
    materialize,
    scratch_scope,
)
from tests.support import assert_same_table, open_tables, physical_plan

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS book_id"
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_against_aggregate_uses_aqe_skew_join(skewed, settings):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    settings(NO_BROADCASTS | skew_conf)
    joined_df = joins.lookup_join(skewed, skewed.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in physical_plan(joined_df)


def test_salted_lookup_join_balances_partitions(spark, skewed, settings):
    settings(NO_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lookup_df = spark.range(1_000).selectExpr("id AS key", "1 AS found")
    joined_df = materialize(joins.salted_lookup_join(skewed, lookup_df, "key"))
    assert joined_df.selectExpr("count(*)", "count(found)").first() == (60_000, 30_500)
    assert largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize("partitions", [1, 5])
def test_salted_lookup_join_preserves_partition_layout_regardless_of_input_order(
    spark, skewed, settings, partitions
):
    settings(NO_BROADCASTS)
    lookup_df = spark.range(1_000).selectExpr("id AS key", "1 AS found")
    layout = joins.PartitionLayout(partitions, "book_id")
    first_df, second_df = (
        joins.salted_lookup_join(df, lookup_df, "key", layout=layout)
        for df in (skewed, skewed.repartition(3))
    )
    assert first_df.collect() == second_df.collect()
    assert "Exchange" not in physical_plan(first_df).partition("SortMergeJoin")[0]
    assert "ENSURE_REQUIREMENTS" not in physical_plan(first_df)
    assert largest_partition_share(first_df) < 1.5 / partitions


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer("test")
    first_df = checkpointer.store(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert checkpointer.store(first_df.filter("id > 0")).count() == 2
    assert not any(file.exists() for file in files)


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    plan = physical_plan(joins.top_n_per_key(skewed, "key", ["book_id"], 10))
    after_shuffle, _, before_shuffle = plan.partition("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Window " in after_shuffle


def test_tiles_are_bounded_and_cover_every_pair_once(skewed):
    left_df, right_df = (
        df.groupBy("key", *TILE_COLUMNS).count()
        for df in assign_tiles(skewed, skewed, ["key"], 5_000)
    )
    tiles_df = left_df.toDF("key", *TILE_COLUMNS, "a").join(
        right_df.toDF("key", *TILE_COLUMNS, "b"), ["key", *TILE_COLUMNS]
    )
    max_tile_rows, pair_count = tiles_df.selectExpr(
        "max(greatest(a, b))", "sum(a * b)"
    ).first()
    assert max_tile_rows < 5_500 and pair_count == 30_000**2 + 30_000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(catalog.canonical_ratings(spark, tiny_dir))
    assert (
        "EqualTo(has_read,1)" in plan
        and "batch_day" not in plan
        and "hashpartitioning" not in plan
    )
    assert "LessThanOrEqual(event_time" in physical_plan(
        history.validation_history_features(spark, tiny_dir)
    )


def test_materialize_writes_to_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_temp_files_but_keeps_shared_tables(spark, odd_dir):
    data = BookData(spark, odd_dir)
    with scratch_scope(spark):
        temp_df, shared_df = run_concurrently(
            spark, lambda: materialize(spark.range(3)), lambda: data.edition_map
        )
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and shared_df.count() > 0


@pytest.mark.parametrize(
    "name", ["neighbour_rating_predictions", "validate_submissions"]
)
def test_results_do_not_depend_on_broadcast_joins(spark, odd_dir, settings, name):
    settings(
        NO_BROADCASTS
        | {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    expected = open_tables(odd_dir).sql(plain_sql(name)).to_arrow_table()
    assert_same_table(named_queries()[name](spark, odd_dir).toArrow(), expected)
