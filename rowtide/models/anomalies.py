"""Anomaly detection on each table's hourly write volume, relative to a seasonal baseline.

All windows run over hourly counts, so each window partition has at most one row per calendar hour.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.clock import HOUR, epoch_seconds, from_epoch_millis
from rowtide.functions.positions import DELETE, INSERT, READ, UPDATE
from rowtide.schemas import TABLE_NAME
from rowtide.scratch import materialize

# Longer table-wide gaps collapse to one row, so a bad timestamp cannot add years of zero-count rows.
MAX_ZERO_FILL_HOURS = 366 * 24
# A run of idle hours is an outage if its probability under the baseline is below this threshold.
OUTAGE_PROBABILITY_THRESHOLD = 1e-5

_SERIES_KEY = (*TABLE_NAME, "op")
# Upper bound on the estimated probability that an hour is active.
_MAX_ACTIVE_PROBABILITY = 0.95
# 75% of a standard normal distribution lies within this distance of zero.
_NORMAL_75_PERCENT = 1.15


def change_anomalies(changes: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each table's hourly insert, update and delete counts, with expected counts and scores.

    The output covers every hour from a table's first change to the end of the whole log.
    ``n_hours`` is 1, except for gaps longer than a year. First, improbably long runs of idle hours
    are flagged ``in_outage``. The baseline is then estimated from the remaining hours, with the
    highest counts capped so that incidents do not skew it. The score is a robust z-score: positive
    for a spike such as a mass delete, negative for a drop. ``is_anomaly`` flags outages and scores
    whose absolute value reaches ``threshold``. Snapshot reads and duplicate events are ignored.
    """
    n_changes = F.col("n_changes")
    series_window = Window.partitionBy(*_SERIES_KEY)

    def mask_outages(value: Column) -> Column:
        return F.when(~F.col("in_outage"), value)

    capped = mask_outages(
        F.least(
            n_changes,
            F.percentile(mask_outages(n_changes), 0.98).over(series_window) + 1,
        )
    )
    # Anscombe transform: Poisson noise has a standard deviation of about 1 regardless of the rate.
    residual = 2 * (F.sqrt(n_changes + 3 / 8) - F.sqrt(F.col("expected") + 3 / 8))
    robust_std = (
        F.percentile(mask_outages(F.abs(residual)), 0.75).over(series_window)
        / _NORMAL_75_PERCENT
    )
    scored = (
        _mark_outages(_hourly_counts(changes))
        .withColumn("capped", capped)
        .withColumn("expected", _seasonal_baseline("capped") * F.col("n_hours"))
        .withColumn("score", residual / F.greatest(robust_std, F.lit(1.0)))
        .withColumn("is_anomaly", F.col("in_outage") | (F.abs("score") >= threshold))
    )
    metric_columns = (
        "n_hours",
        "n_changes",
        "expected",
        "score",
        "in_outage",
        "is_anomaly",
    )
    return scored.select(*_SERIES_KEY, "hour_start", *metric_columns)


def _seasonal_baseline(column: str) -> Column:
    """Return the per-series mean of ``column``, scaled by hour-of-day and day-of-week factors."""

    def mean_by(*calendar_keys: Column) -> Column:
        return F.avg(column).over(Window.partitionBy(*_SERIES_KEY, *calendar_keys))

    def seasonal_factor(calendar_key: Column) -> Column:
        ratio = F.when(
            F.col("n_hours") == 1, F.try_divide(mean_by(calendar_key), mean_by())
        )
        return F.coalesce(ratio, F.lit(1.0))

    hour = F.col("hour_start")
    series_mean = F.coalesce(mean_by(), F.lit(0.0))
    return (
        series_mean
        * seasonal_factor(F.hour(hour))
        * seasonal_factor(F.weekday(hour.cast("date")))
    )


def _mark_outages(counts: DataFrame) -> DataFrame:
    is_idle = F.col("n_changes") == 0
    idle_neg_log_prob = -F.log1p(
        -F.least(_seasonal_baseline("busy"), F.lit(_MAX_ACTIVE_PROBABILITY))
    )
    run_window = Window.partitionBy(*_SERIES_KEY, "busy_so_far")
    is_unlikely = F.sum("surprise").over(run_window) >= -log(
        OUTAGE_PROBABILITY_THRESHOLD
    )
    return (
        counts.withColumn("busy", (~is_idle).cast("int"))
        .withColumn(
            "busy_so_far",
            F.sum("busy").over(Window.partitionBy(*_SERIES_KEY).orderBy("hour")),
        )
        .withColumn("surprise", F.when(is_idle, idle_neg_log_prob))
        .withColumn("in_outage", is_idle & (is_unlikely | (F.col("n_hours") > 1)))
    )


def _hourly_counts(changes: DataFrame) -> DataFrame:
    """Return zero-filled hourly counts from each table's first change to the end of the log."""
    hour = F.col("hour")
    writes = (
        changes.filter(F.col("op") != READ).drop("before_row", "after_row").distinct()
    )
    writes_with_hour = writes.withColumn(
        "hour", F.floor(epoch_seconds(F.col("changed_at")) / HOUR)
    )
    counts = writes_with_hour.groupBy(*_SERIES_KEY, hour).agg(
        F.count("*").alias("n_changes")
    )
    counts = materialize(counts, "hourly-changes")
    log_end = (counts.agg(F.max(hour)).first()[0] or 0) + 1

    def make_period(start: Column, length: Column) -> Column:
        return F.struct(start.alias("hour"), length.cast("long").alias("n_hours"))

    # Fill gaps by expanding each active hour to include the idle hours that follow it.
    next_active_hour = F.lead(hour, 1, log_end).over(
        Window.partitionBy(*TABLE_NAME).orderBy(hour)
    )
    gap_hours = F.col("next_busy") - hour - 1
    periods = F.when(
        gap_hours <= MAX_ZERO_FILL_HOURS,
        F.transform(
            F.sequence(hour, hour + gap_hours),
            lambda start: make_period(start, F.lit(1)),
        ),
    ).otherwise(F.array(make_period(hour, F.lit(1)), make_period(hour + 1, gap_hours)))
    time_spine = (
        counts.select(*TABLE_NAME, hour)
        .distinct()
        .withColumn("next_busy", next_active_hour)
        .select(*TABLE_NAME, F.inline(periods))
        .withColumn("op", F.explode(F.lit([INSERT, UPDATE, DELETE])))
        .withColumn("hour_start", from_epoch_millis(hour * HOUR * 1000))
    )
    return time_spine.join(counts, [*_SERIES_KEY, "hour"], "left").fillna(
        0, ["n_changes"]
    )
