"""Tests for the training cost of gradient boosting initialised from the mean."""

from pyspark.sql import functions as F

from ratingloom.models import boosting
from ratingloom.models.features import FeatureList


def test_extra_boosting_rounds_do_not_rescan_ratings(spark):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: rows_read.add(1) or float(value), "double")
    ratings = spark.range(0, 20, 1, 1).selectExpr(
        "id AS draw", "id % 4 AS a", "double(id) AS rating"
    )
    validation = FeatureList(numeric=["a"]).assemble(ratings)
    train = validation.withColumn("rating", counting_udf("draw"))
    cumulative_reads = []
    for rounds in (1, 3):
        boosting.fit_trees(
            train,
            validation,
            boosting.TreeSettings(depth=1),
            rounds,
            patience=5,
            from_mean=True,
        )
        cumulative_reads.append(rows_read.value)
    assert cumulative_reads[1] == 2 * cumulative_reads[0] > 0


def test_fit_trees_returns_train_rmse_per_round(spark):
    ratings = spark.range(0, 20, 1, 1).selectExpr(
        "id AS draw", "id % 2 AS a", "4D * (id % 2) AS rating"
    )
    train = FeatureList(numeric=["a"]).assemble_scalars(ratings)
    tree_settings = boosting.TreeSettings(1, learning_rate=0.5)
    assert boosting.fit_trees(
        train, train.filter("a = 1"), tree_settings, 2, patience=5, from_mean=True
    ).train_rmse == [1, 0.5]
