"""Forecast daily net revenue per category."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import coalesce_zero, total
from starmart.model.star import StarSchema
from starmart.operators.joins import null_safe_join
from starmart.sources.scratch import checkpoint

# L2 regularization strength: shrinks each calendar effect towards zero with the weight of this many transactions.
_PRIOR_ROWS = 25
# Convergence threshold for the largest coefficient update, on the log scale.
_TOLERANCE = 1e-9


def backtest(star: StarSchema, horizon: int = 28) -> DataFrame:
    """Hold out the last `horizon` days, forecast them from the earlier days, and return actuals and forecasts.

    Revenue is forecast as volume times the category's mean net amount per transaction, because a few large
    outliers mask the seasonality in revenue itself. Volume is modelled as a trend times month, day-of-week
    and day-of-month factors. Each category's model is trained on one row per day.
    """
    daily = checkpoint(
        star.rows("category", "date", matched=("date",))
        .groupBy("category", F.unix_date("date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            coalesce_zero(total("signed_amount")).alias("net"),
        )
    )
    first_day, last_day = (
        day or 0 for day in daily.agg(F.min("day"), F.max("day")).first()
    )
    training = daily.filter(F.col("day") <= last_day - horizon).withColumn(
        "net", F.col("net").cast("double")
    )
    forecasts = training.groupBy("category").applyInPandas(
        _make_forecaster(first_day, last_day, horizon),
        "category string, day int, forecast_net double",
    )
    return null_safe_join(forecasts, daily, ["category", "day"], "left").select(
        "category",
        F.date_from_unix_date("day").alias("date"),
        coalesce_zero(F.col("net")).alias("actual_net"),
        "forecast_net",
    )


def _make_forecaster(
    first_day: int, last_day: int, horizon: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a forecast function that fits a regularized Poisson regression using Newton's method.

    The L2 penalty makes the optimum unique, so the iteration converges. The same model is used for any history
    length. In a short history, steady growth is penalized less as a single trend than as several month effects,
    and unseen months have no effect.
    """

    def forecast(history: pd.DataFrame) -> pd.DataFrame:
        days = np.arange(first_day, last_day + 1)
        num_train_days = len(days) - horizon
        volume = np.bincount(
            history["day"] - first_day, history["rows"], minlength=num_train_days
        )
        months = days.astype("datetime64[D]").astype("datetime64[M]")
        seasonal_indices = {
            7: days % 7,
            31: days - months.astype("datetime64[D]").astype(int),
            12: months.astype(int) % 12,
        }
        level_and_trend = np.ones(len(days)), np.linspace(-1, 1, len(days))
        design = np.column_stack(
            [
                *level_and_trend,
                *(
                    np.eye(period)[indices]
                    for period, indices in seasonal_indices.items()
                ),
            ]
        )

        train_design = design[:num_train_days]
        coefficients = np.zeros(design.shape[1])
        l2_penalty = np.append(0, np.full(len(coefficients) - 1, _PRIOR_ROWS))
        while True:
            expected = volume.mean() * np.exp(design @ coefficients)
            hessian = train_design.T @ (
                expected[:num_train_days, None] * train_design
            ) + np.diag(l2_penalty)
            step = np.linalg.solve(
                hessian,
                train_design.T @ (volume - expected[:num_train_days])
                - l2_penalty * coefficients,
            )
            if abs(step).max() < _TOLERANCE:
                break
            # Damp the step to avoid overshooting: no day's fitted volume changes by more than a factor of e.
            coefficients += step / max(1, abs(train_design @ step).max())
        net = expected[-horizon:] * history["net"].sum() / volume.sum()
        return pd.DataFrame(
            {
                "category": history["category"].iloc[0],
                "day": days[-horizon:],
                "forecast_net": net,
            }
        )

    return forecast
