"""Aggregate expressions for forecast accuracy, and a significance test for drift."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    count,
    exp,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from stationflow.functions.numbers import non_negative, round_for_comparison

METRICS = ("n_rows", "rmse", "mae", "r2", "bias", "poisson_deviance")

# Keeps the Poisson deviance finite when a prediction is zero.
_DEVIANCE_OFFSET = 1e-6
_KS_TERMS = 100


def rmse(observed: Column, predicted: Column) -> Column:
    error = non_negative(predicted) - observed
    return sqrt(avg(error * error))


def regression_metrics(observed: Column, predicted: Column) -> list[Column]:
    """Return single-pass aggregates for ``METRICS``, with predictions clipped at zero.

    R-squared is null for fewer than two rows. For constant demand, it is 1 for a perfect fit and
    0 otherwise.
    """
    observed = observed.cast("double")
    predicted = non_negative(predicted)
    error = predicted - observed
    n_rows, mse = count("*"), avg(error * error)
    r2 = (
        when(n_rows < 2, None)
        .when(F.min(observed) == F.max(observed), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(observed)))
    )
    rate = predicted + _DEVIANCE_OFFSET
    log_term = when(observed == 0, 0.0).otherwise(observed * log(observed / rate))
    deviance = 2 * avg(log_term - observed + rate)
    values = (n_rows, sqrt(mse), avg(F.abs(error)), r2, avg(error), deviance)
    return [value.alias(name) for name, value in zip(METRICS, values, strict=True)]


def ks_p_value(statistic: Column, n_left: Column, n_right: Column) -> Column:
    """Return the asymptotic two-sample Kolmogorov-Smirnov p-value, corrected for sample size."""
    sqrt_n = sqrt(try_divide(n_left.cast("double") * n_right, n_left + n_right))
    x = sqrt_n * statistic + try_divide(lit(1.0), 6 * sqrt_n)
    series_sum = aggregate(
        sequence(lit(1), lit(_KS_TERMS)),
        lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * exp(-2.0 * k * k * x * x),
    )
    return when(x < 0.2, 1.0).otherwise(round_for_comparison(2 * series_sum))
