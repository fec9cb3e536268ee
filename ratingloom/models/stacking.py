"""Stacking: fit ensemble weights for blending prediction files."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.domain import PAIR_KEYS, STAGES
from ratingloom.errors import DataError, JobError
from ratingloom.operators.joins import semi_join
from ratingloom.operators.submissions import (
    first_predictions,
    replicate_per_file,
    assign_file_numbers,
    fill_predictions,
    truth_rows,
)
from ratingloom.runtime import repartition_without_coalescing, create_report_df


def stack_files(
    submissions: DataFrame,
    solution: DataFrame,
    test_pairs: DataFrame,
    fill_value: float | None,
) -> DataFrame:
    """Return the convex file weights that minimise public RMSE, along with the blend's RMSE on each stage.

    Because the weights sum to 1, the blend's error is the weighted sum of the files' errors. Spark
    aggregates the mean error product for each pair of files, and the weights are solved from that matrix.
    """
    files = assign_file_numbers(submissions)
    file_names = [row.file_name for row in files.orderBy("file_no").collect()]
    ground_truth = (
        semi_join(truth_rows(solution), test_pairs, PAIR_KEYS)
        .groupBy(*PAIR_KEYS, "stage", "rating")
        .count()
    )
    predictions = fill_predictions(
        replicate_per_file(ground_truth, files),
        first_predictions(submissions),
        fill_value,
        by=["file_name"],
    )
    errors = (
        repartition_without_coalescing(predictions, *PAIR_KEYS)
        .groupBy(*ground_truth.columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(file_name, rating_predict - rating AS error))).error AS errors"
            )
        )
    )
    moments = (
        errors.selectExpr(
            "stage", "count", "errors", "posexplode(errors) AS (file_a, error_a)"
        )
        .selectExpr(
            "* EXCEPT (errors)",
            "posexplode(slice(errors, 1, file_a + 1)) AS (file_b, error_b)",
        )
        .groupBy("stage", "file_a", "file_b")
        .agg(
            F.expr(
                "IF(every(error_a IS NOT NULL), sum(count * error_a * error_b) / sum(count), NULL) AS product"
            )
        )
        .toArrow()
    )
    if moments["product"].null_count:
        raise DataError(
            "Some predictions are missing, and there is no training rating to fill them with."
        )
    public_gramian, private_gramian = (
        _to_symmetric_matrix(
            moments.filter(pc.field("stage") == stage), len(file_names)
        )
        for stage in STAGES
    )
    if not len(public_gramian):
        raise DataError(
            "There is no public rating with predictions to learn the weights from."
        )

    weights = simplex_least_squares(public_gramian)
    rmse = [
        float(np.sqrt(max(weights @ gramian @ weights, 0))) if len(gramian) else None
        for gramian in (public_gramian, private_gramian)
    ]
    rows = [(name, weight, *rmse) for name, weight in zip(file_names, weights.tolist())]
    return create_report_df(
        submissions.sparkSession,
        rows,
        "file_name string, weight double, public_rmse double, private_rmse double",
    )


def _to_symmetric_matrix(moments: pa.Table, num_files: int) -> np.ndarray:
    """Build a symmetric matrix from the triangle in ``moments``, or an empty matrix if it has no rows."""
    matrix = np.zeros((num_files, num_files) if len(moments) else (0, 0))
    rows = moments["file_a"].to_numpy()
    columns = moments["file_b"].to_numpy()
    matrix[rows, columns] = matrix[columns, rows] = moments["product"].to_numpy()
    return matrix


def simplex_least_squares(
    gramian: np.ndarray, tolerance: float = 1e-10, max_steps: int = 2_000_000
) -> np.ndarray:
    """Minimise ``w @ gramian @ w`` over non-negative weights that sum to 1.

    Uses pairwise Frank-Wolfe with exact line search: each step moves weight from the active file with
    the highest gradient to the file with the lowest.
    """
    weights = np.zeros(len(gramian))
    weights[np.argmin(np.diag(gramian))] = 1
    gradient = gramian @ weights
    for _ in range(max_steps):
        target = np.argmin(gradient)
        source = np.argmax(np.where(weights > 0, gradient, -np.inf))
        gap = gradient[source] - gradient[target]
        if gap <= tolerance:
            return weights
        curvature = (
            gramian[target, target]
            + gramian[source, source]
            - 2 * gramian[target, source]
        )
        step_size = (
            gap / curvature if curvature * weights[source] > gap else weights[source]
        )
        weights[target] += step_size
        weights[source] -= step_size
        gradient += step_size * (gramian[target] - gramian[source])
    raise JobError(f"The blending weights have not converged after {max_steps} steps.")
