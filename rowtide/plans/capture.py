"""Plans that convert tables and the change log into change events and messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs import capture as jobs
from rowtide.operators import capture, encode, evolution
from rowtide.operators.decode import decode_changes
from rowtide.operators.ingest import get_max_id
from rowtide.operators.replay import exclude_deletes
from rowtide.plans.shop import CAPTURED_DATABASES, CAPTURED_TABLES, ShopData
from rowtide.schemas import ACTIVITY, LOG_POSITION, TABLE_NAME, TOPIC_PREFIX
from rowtide.sources import topics
from rowtide.spec import TableSpec
from rowtide.streaming.capture import resume_capture
from rowtide.streaming.playback import play_back
from rowtide.streaming.snapshot import replay_snapshot, snapshot_in_chunks

_RAW_COLUMNS = ("msg_key", "msg_value")


def _parse_payload(column: str, payload_schema: str) -> Column:
    return F.from_json(column, f"payload {payload_schema}")["payload"]


def _with_id(messages_df: DataFrame) -> DataFrame:
    """Add the ``id`` from the message key and a ``tombstone`` flag to wrapped activity messages."""
    row_id = _parse_payload("msg_key", "struct<id: bigint>")["id"]
    return messages_df.withColumns(
        {"id": row_id, "tombstone": F.col("msg_value").isNull()}
    )


def activity_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the activity log, ingest the inbox, publish both and return the decoded topic."""
    data = ShopData(spark, data_dir)
    topics_path = data.output("topics")
    jobs.activity_to_topic(
        spark,
        inbox=data.path("activity_inbox"),
        catalog=data.path("product_catalog"),
        log=data.working_copy("user_activity_log"),
        quarantine=data.output("quarantine"),
        topics=topics_path,
    )
    changes_df = decode_changes(topics.read_topics(spark, topics_path), ACTIVITY)
    return changes_df.select(
        "id", "topic", "op", "log_file", "log_pos", *ACTIVITY.fields
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an activity log snapshot and return the messages with selected payload fields."""
    data = ShopData(spark, data_dir)
    topics_path = data.output("topics")
    jobs.publish_snapshot(
        spark, data.path("user_activity_log"), topics_path, data.output("offsets")
    )
    envelope = _parse_payload(
        "msg_value",
        "struct<op: string, source: struct<file: string, pos: bigint>, "
        "after: struct<id: bigint, product_name: string, timestamp: bigint>>",
    )
    return (
        topics.read_published(spark, topics_path)
        .withColumn("envelope", envelope)
        .select(
            "envelope.after.id",
            "topic",
            "envelope.op",
            F.col("envelope.source.file").alias("log_file"),
            F.col("envelope.source.pos").alias("log_pos"),
            "envelope.after.product_name",
            F.col("envelope.after.timestamp").alias("event_ms"),
            *_RAW_COLUMNS,
        )
    )


def snapshot_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot ``customer`` and ``orders`` in one run and return the messages with field counts."""
    data = ShopData(spark, data_dir)
    topics_path, tables = data.output("topics"), []
    for name in ("customer", "orders"):
        schema = spark.read.parquet(data.path(name)).schema
        tables.append(
            (data.path(name), TableSpec("shop", name, schema, key=(schema[0].name,)))
        )
    jobs.publish_snapshots(spark, tables, topics_path, data.output("offsets"))
    envelope = _parse_payload(
        "msg_value", "struct<op: string, after: map<string, string>>"
    )
    after_values = F.map_values("envelope.after")
    return (
        topics.read_published(spark, topics_path)
        .withColumn("envelope", envelope)
        .select(
            "topic",
            F.map_values(_parse_payload("msg_key", "map<string, bigint>"))[0].alias(
                "row_key"
            ),
            "envelope.op",
            F.size(after_values).alias("n_members"),
            (F.size(after_values) - F.size(F.array_compact(after_values))).alias(
                "n_nulls"
            ),
            *_RAW_COLUMNS,
        )
    )


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the captured tables' changes and return the messages, including tombstones."""
    data = ShopData(spark, data_dir)
    topics_path = data.output("topics")
    changes_path = data.path("row_changes")
    jobs.publish_changes(
        spark,
        changes_path,
        topics_path,
        CAPTURED_DATABASES,
        CAPTURED_TABLES,
        TOPIC_PREFIX,
    )
    after_image = _parse_payload(
        "msg_value", "struct<after: struct<timestamp: bigint>>"
    )["after"]
    event_ms = after_image["timestamp"].alias("event_ms")
    messages_df = _with_id(topics.read_published(spark, topics_path))
    return messages_df.select(
        "topic", "id", "seq", "op", *LOG_POSITION, "tombstone", event_ms, *_RAW_COLUMNS
    )


def chunked_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chunked snapshot alongside the change feed, restart halfway and replay the topic."""
    data = ShopData(spark, data_dir)
    topics_path = data.output("topics")
    num_ranges = data.read("range_reads").select("id_from", "id_to").distinct().count()
    play_back(
        data.read("change_feed"),
        "arrived_at",
        snapshot_in_chunks,
        reads=data.path("range_reads"),
        fetched=data.path("range_rows"),
        topics=topics_path,
        max_ranges=(num_ranges + 1) // 2,
    )
    return replay_snapshot(spark, topics_path)


def resume_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log from the saved offset, with a restart, and return distinct messages."""
    data = ShopData(spark, data_dir)
    topics_path = data.output("topics")
    play_back(
        data.read("row_changes"),
        "changed_at",
        resume_capture,
        topics=topics_path,
        offsets=data.working_copy("capture_offsets"),
        databases=CAPTURED_DATABASES,
        tables=CAPTURED_TABLES,
    )
    messages_df = _with_id(topics.read_published(spark, topics_path))
    return messages_df.select(
        "topic", "id", "op", *LOG_POSITION, "tombstone"
    ).distinct()


def capture_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the activity log for rows above the replica's maximum id and return them as inserts."""
    data = ShopData(spark, data_dir)
    high_water_mark = get_max_id(data.read("activity_replica"))
    inserts_df = jobs.poll_inserts(
        spark, data.path("user_activity_log"), data.output("polled"), high_water_mark
    )
    return inserts_df.select(
        "id", *TABLE_NAME, "op", "log_pos", "before_row", "after_row"
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each activity row to a typed snapshot read event at the initial log position."""
    activity_df = ShopData(spark, data_dir).activity()
    return capture.snapshot_changes(activity_df, ACTIVITY).drop("changed_at")


def _diff_replica_to_source(data: ShopData) -> DataFrame:
    return capture.diff_changes(
        exclude_deletes(data.read("activity_replica")), data.activity(), ACTIVITY
    )


def diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that sync the stale replica with the activity log."""
    changes_df = _diff_replica_to_source(ShopData(spark, data_dir))
    return changes_df.select("id", "op", "before_row", "after_row")


def write_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes that repair the stale replica and return the topic's messages."""
    data = ShopData(spark, data_dir)
    topics_path = data.output("topics")
    routed_df = capture.route_topics(_diff_replica_to_source(data), TOPIC_PREFIX)
    topics.write_topics(encode.encode_changes(routed_df, ACTIVITY), topics_path)
    messages_df = _with_id(topics.read_published(spark, topics_path))
    return messages_df.select("topic", "id", "seq", "op", "tombstone")


def filter_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the change log by the shop's include lists."""
    changes_df = ShopData(spark, data_dir).read("row_changes")
    return capture.filter_captured(changes_df, CAPTURED_DATABASES, CAPTURED_TABLES)


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change event with its destination topic."""
    routed_df = capture.route_topics(
        ShopData(spark, data_dir).read("row_changes"), TOPIC_PREFIX
    )
    return routed_df.select("topic", "id", "op", *LOG_POSITION)


def encode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each change event as a keyed, unwrapped message, adding a tombstone per delete."""
    routed_df = capture.route_topics(
        ShopData(spark, data_dir).read("row_changes"), TOPIC_PREFIX
    )
    return encode.encode_changes(routed_df, ACTIVITY, wrapped=False)


def resolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct change event with its table's schema version at that log position."""
    data = ShopData(spark, data_dir)
    changes_df = (
        data.read("row_changes")
        .select(*TABLE_NAME, "id", "op", *LOG_POSITION)
        .distinct()
    )
    return evolution.resolve_schema(changes_df, data.read("schema_history"))
