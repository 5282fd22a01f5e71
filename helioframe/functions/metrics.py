"""Forecast error metrics and loss functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An element-wise loss function of (predicted, actual).
Loss = Callable[[Column, Column], Column]


def error_aggregates(error: str, suffix: str = "") -> list[Column]:
    """Return the `mae`, `mse` and `rmse` aggregates of an error column, ignoring nulls."""
    return [
        F.expr(f"avg(abs({error})) AS mae{suffix}"),
        F.expr(f"avg({error} * {error}) AS mse{suffix}"),
        F.expr(f"sqrt(avg({error} * {error})) AS rmse{suffix}"),
    ]


def mase(mae: str = "mae", naive_mae: str = "naive_mae") -> Column:
    """Return the mean absolute scaled error (Hyndman and Koehler, 2006), or infinity if `naive_mae` is 0 or null."""
    return F.expr(f"if({naive_mae} > 0, {mae} / {naive_mae}, double('inf'))")


def squared_loss(predicted: Column, actual: Column) -> Column:
    """Return the squared error of each prediction."""
    return (predicted - actual) * (predicted - actual)
