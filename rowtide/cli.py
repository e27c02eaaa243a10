"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.positions import LogPosition
from rowtide.jobs import (
    archive,
    capture,
    daily_totals,
    history,
    ingest,
    maintenance,
    repair,
    replicate,
)
from rowtide.plans.registry import all_plans
from rowtide.session import build_session
from rowtide.sources.results import replace_result
from rowtide.sources.tables import JdbcTable, Location
from rowtide.sources.topics import KafkaTopics, Topics
from rowtide.spec import TableSpec
from rowtide.streaming import capture as capture_streams
from rowtide.streaming import carts, monitors, sessions, snapshot, traffic
from rowtide.streaming import ingest as ingest_streams
from rowtide.streaming import replicate as replicate_streams


def run(
    spark: SparkSession,
    data_dir: str,
    plan: str = "replay_event_summary",
    target: str | None = None,
) -> DataFrame:
    """Run a plan on a directory of shop tables and write the result if a target is given."""
    plans = all_plans()
    if plan not in plans:
        raise SystemExit(
            f"There is no plan {plan!r}. Choose from: {', '.join(sorted(plans))}"
        )
    result = plans[plan](spark, data_dir)
    return replace_result(result, target) if target else result


COMMANDS: Sequence[Callable[..., Any]] = (
    run,
    ingest.ingest_activity,
    ingest.load_dump,
    ingest.validate_dump,
    ingest.land_by_date,
    ingest.remove_duplicates,
    ingest.generate_load,
    capture.activity_to_topic,
    capture.publish_snapshot,
    capture.publish_changes,
    capture.poll_inserts,
    replicate.replay_event_summary,
    replicate.decode_topics,
    replicate.fill_dead_letters,
    replicate.replicate_topics,
    replicate.replicate_tables,
    replicate.replicate_all_versions,
    replicate.restore_as_of,
    replicate.compact_archive,
    replicate.import_replica,
    replicate.merge_into_replica,
    archive.repartition_topics,
    archive.anonymise_inactive_users,
    archive.derive_schema_history,
    archive.decode_logical_types,
    repair.repair_replica,
    repair.republish_lost_changes,
    daily_totals.build_daily_totals,
    daily_totals.refresh_daily_totals,
    history.write_row_history,
    history.write_daily_feed,
    history.archive_deleted_rows,
    history.roll_back,
    ingest_streams.ingest_activity_stream,
    ingest_streams.feed_activity,
    capture_streams.resume_capture,
    capture_streams.capture_inserts_stream,
    snapshot.snapshot_in_chunks,
    replicate_streams.replicate_stream,
    replicate_streams.maintain_row_history,
    replicate_streams.archive_topics,
    monitors.track_change_volume,
    monitors.track_product_totals,
    monitors.watch_capture_stalls,
    traffic.track_hourly_activity,
    traffic.track_trending_products,
    sessions.track_sessions,
    carts.match_conversions,
    carts.track_open_carts,
    maintenance.compact_table,
    maintenance.list_retired_folders,
)


def _make_config_or_path_parser(kind: type) -> Callable[[str], Any]:
    """Return a parser that loads JSON ``@FILE`` into ``kind`` and treats other text as a path."""
    return lambda text: (
        kind(**json.loads(Path(text[1:]).read_text())) if text[:1] == "@" else text
    )


def _log_position(text: str) -> LogPosition:
    log_file, *numbers = text.split(":")
    return LogPosition(log_file, *map(int, numbers))


# Maps each parameter type to its metavar and parser.
_OPTION_PARSERS: dict[Any, tuple[str | None, Callable[[str], Any]]] = {
    str: (None, str),
    str | None: (None, str),
    int: ("N", int),
    int | None: ("N", int),
    datetime: ("TIME", datetime.fromisoformat),
    LogPosition: ("FILE:POS", _log_position),
    Location: ("PATH|@JDBC.json", _make_config_or_path_parser(JdbcTable)),
    Topics: ("PATH|@KAFKA.json", _make_config_or_path_parser(KafkaTopics)),
    # Parsing the spec's schema requires a SparkSession, so the file is loaded later.
    TableSpec: ("SPEC.json", Path),
    Sequence[TableSpec]: (
        "SPEC.json,...",
        lambda text: list(map(Path, text.split(","))),
    ),
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    metavar, parse_value = _OPTION_PARSERS[parameter.annotation]
    required = parameter.default is parameter.empty
    default = getattr(parameter.default, "name", parameter.default)
    help_text = None if required else f"default: {default}"
    parser.add_argument(
        flag, metavar=metavar, type=parse_value, required=required, help=help_text
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Omitted options use the job's own defaults."""
    parser = argparse.ArgumentParser(
        "rowtide", description="Ingestion and change data capture."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        description = re.sub(r":\w+:|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _with_specs_read(option: Any) -> Any:
    if isinstance(option, list):
        return list(map(_with_specs_read, option))
    return (
        TableSpec.from_json(option.read_text()) if isinstance(option, Path) else option
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The process exits with an error if the job fails."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(f"rowtide {job.__name__}", settings=settings)
    result = job(
        spark, **{name: _with_specs_read(value) for name, value in options.items()}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result:
        print(*result, sep="\n")
