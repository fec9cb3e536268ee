"""Data quality checks on the train and test data: referential integrity, coverage, leakage and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.operators import audits
from ratingloom.operators.joins import union_all
from ratingloom.plans import cleaning
from ratingloom.plans.book_data import BookData
from ratingloom.sources.schemas import FOREIGN_KEYS


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching user, book or genre, which result in missing features."""
    data = BookData(spark, data_dir)
    return union_all(
        audits.find_orphan_keys(data[table], data[parent_table], key).selectExpr(
            f"'{table}' AS table_name", f"'{key}' AS column_name", "*"
        )
        for table, key, parent_table in FOREIGN_KEYS
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often validation rows and test pairs reference a user, book or author with no rating history."""
    data = BookData(spark, data_dir)
    split = data.split()
    targets = {
        "validation": (split.validation, data.history(split.cut)),
        "test": (data.authored_targets, data.history()),
    }
    return union_all(
        audits.history_coverage(df, history).select(F.lit(target).alias("target"), "*")
        for target, (df, history) in targets.items()
    )


def test_pair_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test pairs that already appear in the reading log, under the same or another edition."""
    data = BookData(spark, data_dir)
    return audits.find_leaked_pairs(data.targets, data.remap(data["reading_log"]))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each categorical feature between the train and test sets."""
    data = BookData(spark, data_dir)
    return audits.category_drift(cleaning.clean_rows(data, cleaning.union_facts(data)))
