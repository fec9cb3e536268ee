"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def dot_unrolled(left: str, right: str, dim: int) -> Column:
    """Return the dot product of short vectors of known dimension, unrolled to enable Spark code generation."""
    return F.expr(
        " + ".join(
            f"double({left}[{index}]) * {right}[{index}]" for index in range(dim)
        )
    )


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is null or all zeros."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def unit(vector: Column | str) -> Column:
    """Return the L2-normalised vector, or null if it is all zeros."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.when(
            squared_norm > 0, F.transform(vector, lambda x: x / F.sqrt(squared_norm))
        ),
    )


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def mean_vector(column: str, dim: int) -> Column:
    """Aggregate the vectors in ``column`` to their element-wise mean, with partial aggregation before the shuffle."""
    means = ", ".join(
        f"sum({column}[{index}]) / count({column})" for index in range(dim)
    )
    return F.expr(f"cast(array({means}) as array<double>)")


def expand_vector(column: str, prefix: str, dim: int) -> list[str]:
    """Return SQL expressions that expand a vector into the columns ``prefix_0`` to ``prefix_{dim - 1}``."""
    return [f"{column}[{index}] AS {prefix}_{index}" for index in range(dim)]
