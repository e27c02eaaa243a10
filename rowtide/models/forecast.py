"""Hourly traffic forecasting for capacity planning of the database and the capture job."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.clock import HOUR, floor_hour, seconds, wall_clock
from rowtide.functions.events import is_event_type
from rowtide.schemas import EVENT_TYPES
from rowtide.scratch import materialize

_HOURS_PER_WEEK = 7 * 24


def forecast_activity(
    rows: DataFrame, start: datetime, hours: int = _HOURS_PER_WEEK, level_weeks: int = 4
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts per event type, beginning at ``start``.

    The forecast is the type's hourly mean over the last ``level_weeks`` weeks, multiplied by
    day-of-week and hour-of-day seasonal factors. The factors are estimated from the full history of
    all types, which keeps them stable for rare types. Rows at or after ``start`` are used only for
    ``actual``.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError("A forecast must start on the hour")
    hour = F.col("hour_start")
    counts = (
        rows.filter(is_event_type(*EVENT_TYPES))
        .groupBy("event_type", floor_hour(F.col("event_time")).alias("hour_start"))
        .agg(F.count("*").alias("actual"))
    )
    counts = materialize(counts, "hourly-counts")
    calendar_columns = {"weekday": F.weekday(hour.cast("date")), "hour": F.hour(hour)}
    history = counts.filter(hour < wall_clock(start)).withColumns(calendar_columns)

    window_start = wall_clock(start - timedelta(weeks=level_weeks))
    duration = wall_clock(start) - F.greatest(
        window_start, history.agg(F.min(hour)).scalar()
    )
    recent = (
        history.filter(hour >= window_start)
        .groupBy("event_type")
        .agg(F.sum("actual").alias("n"))
    )
    levels = recent.select(
        "event_type", (F.col("n") * HOUR / duration.cast("long")).alias("level")
    )

    daily_mean = F.try_divide(F.sum("actual"), F.count_distinct(hour.cast("date")))
    weekday_means = history.groupBy("weekday").agg(daily_mean.alias("weekday_mean"))
    weekday_factor = F.coalesce(
        F.col("weekday_mean") / history.agg(daily_mean).scalar(), F.lit(1.0)
    )
    hour_totals = history.groupBy("hour").agg(F.sum("actual").alias("hour_total"))
    hour_factor = 24 * F.col("hour_total") / history.agg(F.sum("actual")).scalar()

    grid = rows.sparkSession.range(hours).select(
        F.explode(F.lit(list(EVENT_TYPES))).alias("event_type"),
        (wall_clock(start) + seconds(F.col("id") * HOUR)).alias("hour_start"),
    )
    return (
        grid.withColumns(calendar_columns)
        .join(levels, "event_type", "left")
        .join(weekday_means, "weekday", "left")
        .join(hour_totals, "hour", "left")
        .join(counts, ["event_type", "hour_start"], "left")
        .withColumn("forecast", F.col("level") * weekday_factor * hour_factor)
        .select("event_type", "hour_start", "actual", "forecast")
        .fillna(0)
    )
