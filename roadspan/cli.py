"""Average-speed enforcement and traffic analytics for a road section."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadspan.catalog import JOBS
from roadspan.plans.dashboard import (
    export_violations,
    compute_overall_kpis,
    build_panels,
)
from roadspan.plans.loggers import logged_passage_messages
from roadspan.session import build_session
from roadspan.settings import Rules, StreamSettings
from roadspan.sources.scratch import work_folder
from roadspan.sources.tables import read_detections
from roadspan.sources.topics import KAFKA_CONNECTOR, FolderTopics, KafkaTopics, Topics
from roadspan.sources.wire import RADAR_EVENTS, RESULT_TOPICS
from roadspan.streaming.dashboard import (
    REFRESH_PAUSE_S,
    LivePanels,
    start_dashboard_tables,
    start_status_table,
)
from roadspan.streaming.detections import start_activity_spells, start_deduplication
from roadspan.streaming.enforcement import start_enforcement
from roadspan.streaming.runtime import await_queries
from roadspan.streaming.traffic import start_traffic_table
from roadspan.streaming.trips import start_missed_exit_alerts, start_section_speed
from roadspan.streaming.vehicles import (
    FineLedger,
    LastSeenTable,
    start_ledger,
    start_offender_alerts,
    start_whereabouts,
)

# Streaming tables supported by ``follow``: name -> (source topics, function that starts the query).
_STREAMING_TABLES = {
    "detections": ([RADAR_EVENTS], start_deduplication),
    "radar-activity": ([RADAR_EVENTS], start_activity_spells),
    "missed-exits": ([RADAR_EVENTS], start_missed_exit_alerts),
    "section-speed": ([RADAR_EVENTS], start_section_speed),
    "traffic-counts": ([RADAR_EVENTS], start_traffic_table),
    "whereabouts": ([RADAR_EVENTS], start_whereabouts),
    "offender-alerts": ([RADAR_EVENTS], start_offender_alerts),
    "ledger": (RESULT_TOPICS, start_ledger),
    "dashboard-tables": (RESULT_TOPICS, start_dashboard_tables),
    "dashboard-status": (RESULT_TOPICS, start_status_table),
}
_COMPACTED_TABLES = {"whereabouts": LastSeenTable, "ledger": FineLedger}

_SETTING_HELP = {
    "distance_km": "distance between the radars",
    "limit_kmh": "speed limit",
    "max_travel_ms": "longest time from radar A to radar B that makes a trip",
    "trip_lateness_ms": "how long pairing waits for late detections",
    "stats_lateness_ms": "how long a traffic window waits for late detections",
    "window_ms": "length of a traffic window",
    "trip_cadence_ms": "time between two batches of trips",
    "stats_cadence_ms": "time between two batches of counts",
    "flood_salts": "number of state keys for each flooding plate",
}


def _build_settings[Settings](
    settings_cls: type[Settings], options: argparse.Namespace
) -> Settings:
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(settings_cls)
    }
    try:
        return settings_cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _resolve_topics(path: str | None, options: argparse.Namespace) -> Topics:
    if path:
        return FolderTopics(path, getattr(options, "skip_lost_files", False))
    if options.kafka:
        return KafkaTopics(options.kafka, dict(options.kafka_option))
    raise SystemExit(
        "name a folder for every input and output of messages, or a broker with --kafka"
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    connector_conf = (
        {"spark.jars.packages": KAFKA_CONNECTOR}
        if getattr(options, "kafka", None)
        else {}
    )
    return build_session(options.master, connector_conf | dict(options.conf))


def _bind_rules(func: partial, options: argparse.Namespace) -> partial:
    rules = _build_settings(Rules, options)
    if "rules" in inspect.signature(func).parameters:
        return partial(func, rules=rules)
    if rules != Rules():
        raise SystemExit(
            f"{options.name} does not depend on the distance, the limit or the pairing range"
        )
    return func


def _cmd_enforce(options: argparse.Namespace) -> None:
    """Publish trips, violations and traffic counts from the radar stream."""
    source = _resolve_topics(options.input, options)
    sink = _resolve_topics(options.output, options)
    settings = _build_settings(StreamSettings, options)
    rules = _build_settings(Rules, options)
    spark = _create_session(options)
    if (options.start or ("earliest" if options.input else "newest")) == "newest":
        messages = source.subscribe_to_new(spark, [RADAR_EVENTS], options.checkpoint)
    else:
        messages = source.subscribe(spark, [RADAR_EVENTS])
    await_queries(
        start_enforcement(messages, sink, options.checkpoint, settings, rules)
    )


def _cmd_follow(options: argparse.Namespace) -> None:
    """Continuously update a table from the radar stream or the result topics."""
    topics, start_func = _STREAMING_TABLES[options.name]
    start_query = _bind_rules(
        partial(start_func, settings=_build_settings(StreamSettings, options)), options
    )
    source = _resolve_topics(options.input, options)
    spark = _create_session(options)
    if start_func is start_offender_alerts:
        if not options.data:
            raise SystemExit("offender-alerts needs the archive in --data")
        start_query = partial(start_query, archive=read_detections(spark, options.data))
    await_queries(
        [
            start_query(
                source.subscribe(spark, topics), options.output, options.checkpoint
            )
        ]
    )


def _cmd_compact(options: argparse.Namespace) -> None:
    """Compact a streaming table's changelog into the table. Safe while the stream is running."""
    _COMPACTED_TABLES[options.name](options.output).compact(_create_session(options))


def _show_table(df: DataFrame, title: str) -> None:
    print(title)
    df.show(truncate=40)


def _show_panels(panels: dict[str, DataFrame], rules: Rules) -> None:
    print(f"Section of {rules.distance_km:g} km, limit {rules.limit_kmh:g} km/h\n")
    for title, df in panels.items():
        _show_table(df, title)


def _cmd_dashboard(options: argparse.Namespace) -> None:
    """Print the dashboard's KPIs and tables from the result topics, once or on every refresh."""
    source = _resolve_topics(options.input, options)
    rules = _build_settings(Rules, options)
    spark = _create_session(options)
    if options.every is None:
        messages = source.read(spark, RESULT_TOPICS)
        _show_panels(
            build_panels(compute_overall_kpis(messages), messages, rules), rules
        )
        if options.export:
            print(
                f"Exported {export_violations(messages, options.export).count()} violations to {options.export}"
            )
        return
    state_dir = options.checkpoint or work_folder(spark, "dashboard")
    live_panels = LivePanels(f"{state_dir}/panels")
    subscribe = partial(source.subscribe, spark, RESULT_TOPICS)
    for error in live_panels.refreshes(
        subscribe, f"{state_dir}/progress", options.every
    ):
        if error:
            print(
                f"New messages could not be read, so these are the last known figures: {error}"
            )
        _show_panels(live_panels.read(spark, rules), rules)


def _cmd_send(options: argparse.Namespace) -> None:
    """Send the logged passages to the radar topic, to check a deployment against known speeds."""
    sink = _resolve_topics(options.output, options)
    sink.publish(
        logged_passage_messages(
            _create_session(options), options.data, _build_settings(Rules, options)
        )
    )


def _run(options: argparse.Namespace) -> None:
    """Run one job on the input tables, and print a preview or write the full result."""
    job = _bind_rules(partial(JOBS[options.name]), options)
    parameters = inspect.signature(job).parameters
    for name, value in options.set:
        if name not in parameters.keys() - {"spark", "data_dir", "rules"}:
            raise SystemExit(f"{options.name} has no parameter {name} to set")
        job = partial(
            job,
            **{
                name: (
                    value.split(",")
                    if isinstance(parameters[name].default, tuple)
                    else value
                )
            },
        )
    result = job(_create_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_table(result, options.name)


def _cmd_jobs(_options: argparse.Namespace) -> None:
    """List the jobs that run accepts."""
    for name, job in JOBS.items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_settings_parser(settings_cls: type) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for field in fields(settings_cls):
        if field.name in _SETTING_HELP:
            help_text = f"{_SETTING_HELP[field.name]} (default {field.default})"
            parser.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=field.type,
                metavar="N",
                help=help_text,
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    spark_parser = _build_settings_parser(Rules)
    spark_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    spark_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    kafka_parser = argparse.ArgumentParser(add_help=False)
    kafka_parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="broker for the topics that no folder is named for",
    )
    kafka_parser.add_argument(
        "--kafka-option",
        help="an option of Spark's Kafka connector",
        **key_value_kwargs,
    )

    stream_parser = _build_settings_parser(StreamSettings)
    stream_parser.add_argument(
        "--input", help="Parquet file or folder of messages to read"
    )
    stream_parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder to keep progress in and to resume from",
    )
    stream_parser.add_argument(
        "--drain", action="store_true", help="stop after the messages that are there"
    )
    stream_parser.add_argument(
        "--skip-lost-files",
        action="store_true",
        help="go on if a file of messages has vanished",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="default: the shuffle partitions",
    )
    stream_parser.add_argument(
        "--floods",
        nargs="*",
        type=_parse_key_value,
        metavar="PLATE=RADAR",
        help="default: NOREAD=A",
    )

    parser = argparse.ArgumentParser(prog="roadspan", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    enforce = add_command(
        "enforce", _cmd_enforce, stream_parser, kafka_parser, spark_parser
    )
    enforce.add_argument(
        "--output", help="folder to publish the three result topics to"
    )
    enforce.add_argument(
        "--start",
        choices=["earliest", "newest"],
        help="default: newest on a broker, else earliest",
    )

    follow = add_command(
        "follow", _cmd_follow, stream_parser, kafka_parser, spark_parser
    )
    follow.add_argument("name", choices=_STREAMING_TABLES)
    follow.add_argument("--output", required=True, help="folder of the table")
    follow.add_argument(
        "--data", help="folder of the input tables, for offender-alerts"
    )

    compact = add_command("compact", _cmd_compact, spark_parser)
    compact.add_argument("name", choices=_COMPACTED_TABLES)
    compact.add_argument("--output", required=True, help="folder of the table")

    dashboard = add_command("dashboard", _cmd_dashboard, kafka_parser, spark_parser)
    dashboard.add_argument("--input", help="Parquet file or folder of result messages")
    dashboard.add_argument(
        "--checkpoint",
        help="folder to keep the refreshed figures in and to resume from",
    )
    mode_group = dashboard.add_mutually_exclusive_group()
    refresh_kwargs = {
        "nargs": "?",
        "const": REFRESH_PAUSE_S,
        "type": float,
        "metavar": "SECONDS",
    }
    mode_group.add_argument(
        "--every",
        help=f"keep refreshing, with this pause (default {REFRESH_PAUSE_S:g})",
        **refresh_kwargs,
    )
    mode_group.add_argument(
        "--export", metavar="FOLDER", help="also export all violations as CSV"
    )

    send = add_command("send", _cmd_send, kafka_parser, spark_parser)
    send.add_argument("--data", required=True, help="folder of the input tables")
    send.add_argument("--output", help="folder to publish the radar topic to")

    run = add_command("run", _run, spark_parser)
    run.add_argument("name", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="new folder to store the result in, as Parquet")
    run.add_argument(
        "--set",
        help="a further parameter of the job, such as folder or training_end",
        **key_value_kwargs,
    )

    add_command("jobs", _cmd_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadspan").setLevel(logging.INFO)
    options = build_parser().parse_args(argv)
    options.action(options)
