"""Tests for the number of shuffles needed to build the feature table."""

from ratingloom.plans import preparation
from ratingloom.plans.book_data import BookData
from ratingloom.runtime import materialize, repartition_if_small
from tests.support import count_shuffles


def test_history_features_add_no_extra_shuffle(spark, odd_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = BookData(spark, odd_dir)
    features_df = preparation._build_features(
        data, data.reads, preparation.FillValues(30.0, 5.0), data.history()
    )
    assert count_shuffles(features_df, "event_time") == 3


def test_evenly_partitioned_input_is_not_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    balanced_df = materialize(spark.range(0, 100 * parallelism, 1, parallelism))
    assert repartition_if_small(balanced_df) is balanced_df
