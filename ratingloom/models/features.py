"""Feature selection, schema alignment and vector assembly for model inputs."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType

from ratingloom.domain import CATEGORICAL_FEATURES
from ratingloom.functions.numbers import format_category
from ratingloom.functions.vectors import zeros

log = logging.getLogger(__name__)

# The label and numeric metadata columns.
NON_FEATURE_COLUMNS = (
    "rating",
    "rating_predict",
    "book_id_original",
    "row_ord",
    "has_read",
    "has_author",
)

# Tree models cannot handle missing values, so impute a sentinel lower than any real value.
_MISSING_NUMBER = -1e300


@dataclass(frozen=True)
class FeatureList:
    """A model's input columns: categorical features, numeric features, and vectors with their sizes."""

    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()
    vectors: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        vectors: Mapping[str, int] | None = None,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        exclude: Sequence[str] = NON_FEATURE_COLUMNS,
    ) -> FeatureList:
        """Infer the features from the schema of ``df``.

        Selects the ``categorical`` columns and all numeric and boolean columns, except those in ``exclude``.
        Other string and timestamp columns are ignored.
        """
        dtypes = {
            column.name: column.dataType
            for column in df.schema
            if column.name not in exclude
        }
        numeric_cols = {
            name
            for name, dtype in dtypes.items()
            if isinstance(dtype, NumericType | BooleanType)
        }
        categorical_cols = [name for name in categorical if name in dtypes]
        return cls(
            categorical_cols,
            sorted(numeric_cols - set(categorical_cols)),
            dict(vectors or {}),
        )

    @property
    def names(self) -> list[str]:
        return [*self.categorical, *self.numeric, *self.vectors]

    @property
    def slots(self) -> list[str]:
        """The feature name at each index of the assembled vector."""
        return [name for name in self.names for _ in range(self.vectors.get(name, 1))]

    def vector_masks(self, indices: Iterable[int]) -> dict[str, list[float]]:
        """Return a 0/1 mask per vector feature, marking its elements at ``indices`` of the assembled vector."""
        selected = set(indices)
        slots = list(enumerate(self.slots))
        return {
            name: [float(index in selected) for index, slot in slots if slot == name]
            for name in self.vectors
        }

    def fill_absent(self, df: DataFrame) -> DataFrame:
        """Add any feature columns missing from ``df`` as zeros and log a warning."""
        existing_cols = set(df.columns)
        missing_cols = [name for name in self.names if name not in existing_cols]
        if not missing_cols:
            return df
        log.warning("Filling absent features with 0: %s.", ", ".join(missing_cols))
        return df.withColumns(
            {
                name: zeros(self.vectors[name]) if name in self.vectors else F.lit(0)
                for name in missing_cols
            }
        )

    def align(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select ``keep`` and the features in order, casting categoricals to string and numerics to double."""
        df = self.fill_absent(df)
        dtypes = dict(df.dtypes)
        categorical_cols = [
            format_category(F.col(name), dtypes[name]).alias(name)
            for name in self.categorical
        ]
        return df.select(
            *keep,
            *categorical_cols,
            *[F.col(name).cast("double") for name in self.numeric],
            *self.vectors,
        )

    def _scalars(self) -> dict[str, Column]:
        scalar_cols = [*map(encoded_name, self.categorical), *self.numeric]
        return {
            f"_{name}": F.expr(
                f"coalesce(nanvl(double(`{name}`), NULL), {_MISSING_NUMBER}D)"
            )
            for name in scalar_cols
        }

    def assemble_scalars(self, df: DataFrame) -> DataFrame:
        """Assemble only the scalar features into an array, which is much cheaper to build and bin than an ML vector."""
        return df.withColumn("features", F.array(*self._scalars().values()))

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column. Categorical features must already be encoded."""
        if not self.vectors:
            return self.assemble_scalars(df).withColumn(
                "features", array_to_vector("features")
            )
        input_cols = self._scalars()
        for name in self.vectors:
            is_array = isinstance(df.schema[name].dataType, ArrayType)
            input_cols[f"_{name}"] = array_to_vector(name) if is_array else F.col(name)
        df = df.withColumns(input_cols)
        for name, width in self.vectors.items():
            df = VectorSizeHint(
                inputCol=f"_{name}", size=width, handleInvalid="optimistic"
            ).transform(df)
        return (
            VectorAssembler(inputCols=list(input_cols), outputCol="features")
            .transform(df)
            .drop(*input_cols)
        )


def encoded_name(feature: str) -> str:
    """Return the name of the encoded column for a categorical feature."""
    return f"{feature}_encoded"
