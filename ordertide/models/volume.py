"""Hourly order volume forecasting: a linear trend with multiplicative day-of-week and hour-of-day seasonality."""

from collections.abc import Mapping
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    make_dt_interval,
    pmod,
    sqrt,
    when,
    zeroifnull,
)

from ordertide.functions.times import epoch_seconds, timestamp_literal
from ordertide.session import materialize

_HOURS_PER_WEEK = 7 * 24


def forecast_volume(orders: DataFrame, start: datetime, days: int) -> DataFrame:
    """Return the `actual` and `forecast` hourly order counts for `days` days from `start`.

    The model is fitted on all hours before `start`, which Spark aggregates by week and by hour of the week.
    """
    horizon_hours = days * 24
    created = col("created_at")
    hour_offset = floor(
        (epoch_seconds(created) - epoch_seconds(timestamp_literal(start))) / 3600
    )
    orders_in_range = orders.filter(
        created < timestamp_literal(start + timedelta(days=days))
    )
    volumes = materialize(
        orders_in_range.groupBy(hour_offset.alias("hour")).agg(
            count("*").alias("actual")
        )
    )

    week = floor(col("hour") / _HOURS_PER_WEEK)
    hour_of_week = pmod("hour", _HOURS_PER_WEEK)
    # Replace spikes, such as bulk imports, with the median for that hour of the week.
    median = F.median("actual").over(Window.partitionBy(hour_of_week))
    despiked = when(
        col("actual") > 3 * median + 6 * sqrt(median + 1), ceil(median)
    ).otherwise(col("actual"))
    history = volumes.filter(col("hour") < 0).withColumn("actual", despiked)
    weekly, profile = (
        dict(history.groupBy(period).sum("actual").collect())
        for period in (week, hour_of_week)
    )
    forecast = lit(extrapolate(weekly, profile, horizon_hours))

    calendar = orders.sparkSession.range(horizon_hours, numPartitions=1).toDF("hour")
    return calendar.join(volumes, "hour", "left").select(
        (
            timestamp_literal(start) + make_dt_interval(hours=col("hour").cast("int"))
        ).alias("hour_start"),
        zeroifnull("actual").alias("actual"),
        forecast[col("hour").cast("int")].alias("forecast"),
    )


def extrapolate(
    weekly: Mapping[int, int], profile: Mapping[int, int], horizon_hours: int
) -> np.ndarray:
    """Forecast the next `horizon_hours` from past volumes by week (-1 is the latest) and by hour of the week.

    The trend is a weighted fit over the weeks that have orders. Near-empty weeks, such as those caused by an outlier
    date, get negligible weight, and weeks with no orders are treated as missing data.
    """
    if not weekly:
        return np.zeros(horizon_hours)
    weeks, totals = np.array(sorted(weekly.items()), float).T
    typical_total = (totals**2).sum() / totals.sum()
    weights = np.minimum(4 * totals / typical_total, 1) ** 4
    trend = np.polyfit(weeks, totals, deg=1 if weights.sum() >= 4 else 0, w=weights)

    hourly_shares = (
        np.array([profile.get(hour, 0) for hour in range(_HOURS_PER_WEEK)]).reshape(
            7, 24
        )
        / totals.sum()
    )
    seasonality = np.outer(hourly_shares.sum(axis=1), hourly_shares.sum(axis=0)).ravel()
    week, hour_of_week = np.divmod(np.arange(horizon_hours), _HOURS_PER_WEEK)
    return np.maximum(np.polyval(trend, week), 0) * seasonality[hour_of_week]
