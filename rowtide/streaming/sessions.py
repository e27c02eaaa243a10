"""Streaming sessionization: extend and merge user sessions as actions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.analytics.users import SESSION_GAP
from rowtide.functions.clock import seconds
from rowtide.functions.events import is_event_type
from rowtide.operators.ordered import preceding_max, running_count, scan_groups
from rowtide.operators.skew import salted_join
from rowtide.schemas import PURCHASE
from rowtide.scratch import cached
from rowtide.sources.stored import BatchId, StoredTable
from rowtide.streaming.batches import start_batches
from rowtide.streaming.traffic import stream_actions


def track_sessions(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    target: str,
    gap: int = SESSION_GAP,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain a table of user sessions, split on inactivity longer than ``gap`` seconds.

    Spark's ``session_window`` would drop actions behind the watermark and process the guest account
    in a single task. Instead, the sessions table, partitioned by ``end_date``, serves as the state.
    """
    actions = stream_actions(spark, inbox).filter(F.col("user_id").isNotNull())
    sessions = StoredTable(spark, target, ["end_date"]).create(
        _per_second_sessions(actions).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not sessions.has_batch(batch_id):
            with cached(_per_second_sessions(batch_df)) as updates:
                _upsert_sessions(sessions, updates, gap, batch_id)

    return start_batches(actions, process_batch, checkpoint, available_now)


def _per_second_sessions(actions: DataFrame) -> DataFrame:
    """Aggregate actions into one zero-length session per user and second."""
    ts = F.col("event_time")
    counts = actions.groupBy(
        "user_id", ts.alias("started_at"), ts.alias("ended_at")
    ).agg(
        F.count("*").alias("n_actions"),
        F.count_if(is_event_type(PURCHASE)).alias("n_purchases"),
    )
    return counts.withColumn("end_date", F.col("ended_at").cast("date"))


def _upsert_sessions(
    sessions: StoredTable, updates: DataFrame, gap: int, batch_id: BatchId
) -> None:
    """Merge a batch into the stored sessions it may extend and overwrite affected partitions."""
    lookback_start = F.min("started_at") - seconds(gap)
    (min_date,) = updates.agg(lookback_start.cast("date").cast("string")).first()
    if min_date is None:
        return
    users = updates.select("user_id").distinct()
    recent = sessions.read(
        {part for part in sessions.partitions() if part >= (min_date,)}
    )
    existing = salted_join(recent, users, ["user_id"], "left_semi").withColumn(
        "new", F.lit(False)
    )
    intervals = existing.unionByName(updates.withColumn("new", F.lit(True)))
    with cached(_merge_session_intervals(intervals, gap)) as merged:
        end_dates = F.explode(F.sequence("first_end_date", "end_date")).alias(
            "end_date"
        )
        affected_partitions = sessions.partitions_of(
            merged.filter("new").select(end_dates)
        )
        unchanged = salted_join(
            sessions.read(affected_partitions), users, ["user_id"], "left_anti"
        )
        upserts = merged.filter(sessions.is_in(affected_partitions)).select(
            *updates.columns
        )
        sessions.replace_partitions(
            unchanged.unionByName(upserts), affected_partitions, batch_id
        )


def _merge_session_intervals(intervals: DataFrame, gap: int) -> DataFrame:
    idle_time = F.col("started_at") - F.col("active_until")
    sessionized = scan_groups(
        intervals,
        ["user_id"],
        ["started_at", "new"],
        {"active_until": preceding_max("ended_at")},
        {"session_no": running_count(idle_time.isNull() | (idle_time > seconds(gap)))},
    )
    return sessionized.groupBy("user_id", "session_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_actions").alias("n_actions"),
        F.sum("n_purchases").alias("n_purchases"),
        F.min("end_date").alias("first_end_date"),
        F.max("end_date").alias("end_date"),
        F.max("new").alias("new"),
    )
