"""Tests for scalar feature assembly."""

from ratingloom.models.features import FeatureList
from tests.support import physical_plan


def test_scalars_are_assembled_without_udf(spark):
    df = spark.range(1).selectExpr(
        "id + 2 AS a_encoded", "double('NaN') AS b", "id AS c", "array(7D) AS text"
    )
    features = FeatureList(["a"], ["b", "c"], {"text": 1})
    scalars_df = features.assemble_scalars(df)
    assert "UDF" not in physical_plan(scalars_df)
    assert [*scalars_df.first().features, 7] == list(
        features.assemble(df).first().features.toArray()
    )
