"""Error metrics, as aggregates over a column of prediction errors. Null errors are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingloom.domain import RATING_MAX, RATING_MIN
from ratingloom.functions.numbers import clip


def clipped_error(
    prediction_col: str = "prediction", label_col: str = "rating"
) -> Column:
    """Return the prediction error after clipping the prediction to the rating range."""
    return clip(F.col(prediction_col)) - F.col(label_col)


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def score(rmse_value: Column, mae_value: Column) -> Column:
    """Return 1 minus the mean of RMSE and MAE, each normalised by the rating range. A perfect score is 1."""
    return 1 - (rmse_value + mae_value) / (2 * (RATING_MAX - RATING_MIN))


def error_metrics(error: Column, prefix: str = "") -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``score`` aggregate expressions."""
    metrics = {"rmse": rmse(error), "mae": mae(error)}
    metrics["score"] = score(*metrics.values())
    return [metric.alias(prefix + name) for name, metric in metrics.items()]
