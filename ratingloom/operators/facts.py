"""Build and clean the fact table of read events and test pairs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import CATEGORICAL_FEATURES, TEST, TRAIN
from ratingloom.operators.joins import join_dimension
from ratingloom.operators.ordering import Distribution

# Inclusive range of plausible ages.
MIN_AGE = 5
MAX_AGE = 100

# Sentinel for missing categorical values.
MISSING_CATEGORY = -1


def read_rows(events: DataFrame) -> DataFrame:
    """Return shelf events where the book was read, whether or not it was rated."""
    return events.filter("has_read = 1")


def union_sources(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union ``train`` and ``test`` with a ``source`` tag, filling missing columns with null."""
    tagged_train = train.withColumn("source", F.lit(TRAIN))
    tagged_test = test.withColumn("source", F.lit(TEST))
    return tagged_train.unionByName(tagged_test, allowMissingColumns=True)


def filter_by_tag(rows: DataFrame, value: str, tag_column: str = "source") -> DataFrame:
    """Return the rows where ``tag_column`` equals ``value``."""
    return rows.filter(F.col(tag_column) == value)


def join_dimensions(
    facts: DataFrame,
    users: DataFrame,
    books: DataFrame,
    join_books: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left-join the user and book dimensions onto ``facts``.

    ``join_books`` is an optional custom left join of facts and books that reuses its shuffle for other per-book work.
    """
    facts = join_dimension(facts, users, "user_id")
    if join_books:
        return join_books(facts.drop(*books.drop("book_id").columns), books)
    return join_dimension(facts, books, "book_id")


def is_outlier(
    column: str = "age", low: float = MIN_AGE, high: float = MAX_AGE
) -> Column:
    """Return whether ``column`` is outside ``[low, high]``. Nulls are not outliers."""
    return F.coalesce(~F.col(column).between(low, high), F.lit(False))


def impute_outliers(
    rows: DataFrame, column: str = "age", low: float = MIN_AGE, high: float = MAX_AGE
) -> DataFrame:
    """Replace outliers with the exact median of all values, outliers included, and flag them in ``was_repaired``."""
    outlier = is_outlier(column, low, high)
    median = Distribution(rows, column).median()
    return rows.withColumns(
        {
            "was_repaired": outlier,
            column: F.when(outlier, median).otherwise(F.col(column)),
        }
    )


def fill_nulls(rows: DataFrame, **values) -> DataFrame:
    """Fill nulls with per-column defaults. A default of None leaves the column unchanged."""
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )


def fill_categories(
    rows: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
    sentinel: int = MISSING_CATEGORY,
) -> DataFrame:
    """Fill null categories with ``sentinel``: by default ``-1`` in numeric columns and ``'-1'`` in string columns."""
    dtypes = {name: dtype for name, dtype in rows.dtypes if name in columns}
    return fill_nulls(
        rows,
        **{
            name: str(sentinel) if dtype == "string" else sentinel
            for name, dtype in dtypes.items()
        }
    )
