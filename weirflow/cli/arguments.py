"""Command registration, shared CLI options, and factories that build objects from parsed arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from weirflow.schemas import (
    CATEGORY_SCHEMA,
    HOUSE_SCHEMA,
    PAIR_SCHEMA,
    WATER_SCHEMA,
    SchemaSpec,
    load_schema,
)
from weirflow.sources.csv_folder import CsvFolder
from weirflow.sources.topics import FolderTopic, KafkaTopic, Topic
from weirflow.stores.keyed import (
    CassandraTable,
    KeyedTable,
    ParquetKeyedTable,
    TableSpec,
)
from weirflow.streaming.runs import StreamRun

# Maps each flag to its argparse keyword arguments. Combine option sets with |.
Options = dict[str, dict[str, object]]

DEFAULT_TRIGGER_SECONDS = 10

NAMED_SCHEMAS = {
    "pairs": PAIR_SCHEMA,
    "categories": CATEGORY_SCHEMA,
    "houses": HOUSE_SCHEMA,
    "water": WATER_SCHEMA,
}


class CommandGroup:
    """A group of subcommands. Each is named after its handler, which takes a session and the parsed arguments."""

    def __init__(self, name: str, summary: str) -> None:
        self.name = name
        self.summary = summary
        self._commands: list[tuple[Callable, Options]] = []

    def command(self, options: Options) -> Callable[[Callable], Callable]:
        """Register a command handler, which returns its started queries, a DataFrame to report, or None."""

        def register(handler: Callable) -> Callable:
            self._commands.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add the group and its commands to a parser's subparsers."""
        command_parsers = subparsers.add_parser(
            self.name, help=self.summary
        ).add_subparsers(required=True, metavar="command")
        for handler, options in self._commands:
            name = handler.__name__.replace("_", "-")
            parser = command_parsers.add_parser(
                name,
                help=handler.__doc__,
                description=handler.__doc__,
                allow_abbrev=False,
            )
            parser.set_defaults(
                command=handler, app_name=f"weirflow {self.name} {name}"
            )
            for flag, kwargs in options.items():
                parser.add_argument(flag, **kwargs)


def optional(flag: str, help_text: str, **kwargs: object) -> Options:
    """Define an optional argument."""
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return {flag: {"help": help_text + default_suffix, **kwargs}}


def required(flag: str, help_text: str, **kwargs: object) -> Options:
    """Define a required argument."""
    return optional(flag, help_text, required=True, **kwargs)


def boolean_flag(flag: str, help_text: str) -> Options:
    """Define a boolean flag that takes no value."""
    return optional(flag, help_text, action="store_true")


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


TOPIC_HELP = "a folder of message files, or kafka://SERVERS/TOPIC"
TABLE_HELP = "a folder, or cassandra://KEYSPACE/TABLE[?OPTION=VALUE&...]"

_SOURCE_OPTIONS = optional(
    "--option",
    "an option of Spark's source; repeatable",
    action="append",
    type=_name_and_value,
    metavar="NAME=VALUE",
)
TOPIC_OPTIONS = (
    required("--topic", TOPIC_HELP)
    | optional("--messages-per-trigger", "the most messages in a micro-batch", type=int)
    | optional(
        "--messages-per-file",
        "the most messages in any file; that limit needs it for a folder",
        type=int,
    )
    | _SOURCE_OPTIONS
)
CSV_OPTIONS = (
    required("--input", "a folder or pattern of CSV files")
    | optional("--files-per-trigger", "the most files in a micro-batch", type=int)
    | _SOURCE_OPTIONS
)
OUTPUT_OPTION = required("--output", "the Parquet folder to write")
TABLE_OPTION = required("--table", f"the keyed table: {TABLE_HELP}")
NAMES_OPTION = required("--names", f"the keyed table of customer names: {TABLE_HELP}")
CHECKPOINT_OPTIONS = (
    required("--checkpoint", "the job's own folder, from which it resumes")
    | optional(
        "--progress", "record every micro-batch in this folder, for 'streams progress'"
    )
    | boolean_flag(
        "--explain", "print the stream's schema and query plan before it starts"
    )
)
STREAM_OPTIONS = (
    CHECKPOINT_OPTIONS
    | optional(
        "--trigger",
        "seconds between micro-batches",
        type=float,
        default=DEFAULT_TRIGGER_SECONDS,
    )
    | boolean_flag(
        "--once",
        "work off the input that is there and end, instead of running until stopped",
    )
    | boolean_flag("--reset", "start from the beginning instead of resuming")
)
STATEFUL_STREAM_OPTIONS = (
    STREAM_OPTIONS
    | optional(
        "--state-partitions",
        "number of state partitions, fixed at the first start",
        type=int,
    )
    | boolean_flag(
        "--state-on-heap",
        "keep state in memory instead of RocksDB, which is faster while it is small",
    )
)
REPORT_OPTIONS = (
    optional(
        "--save",
        "write the whole result to this new Parquet folder instead of showing it",
    )
    | optional("--show", "how many rows to show", type=int, default=20)
    | boolean_flag("--explain", "print the result's schema and query plan instead")
)


def schema_option(default: str) -> Options:
    """Define the ``--schema`` option read by ``schema_from_args``."""
    return optional(
        "--schema",
        f"{', '.join(NAMED_SCHEMAS)}, or a file with a schema as JSON or DDL",
        default=default,
    )


def schema_from_args(spark: SparkSession, args: Namespace) -> SchemaSpec:
    """Resolve ``--schema`` to a built-in schema, or load it from a file."""
    return NAMED_SCHEMAS.get(args.schema) or load_schema(spark, args.schema)


def stream_run_from_args(args: Namespace) -> StreamRun:
    """Build a stream runner from the ``STREAM_OPTIONS`` or ``STATEFUL_STREAM_OPTIONS`` arguments."""
    return StreamRun(
        args.checkpoint,
        trigger_seconds=None if args.once else args.trigger,
        state_partitions=getattr(args, "state_partitions", None),
        state_on_disk=not getattr(args, "state_on_heap", True),
        reset=args.reset,
        explain=args.explain,
    )


def csv_folder_from_args(
    args: Namespace, schema: SchemaSpec, header: bool = True
) -> CsvFolder:
    """Build a CSV source from the ``CSV_OPTIONS`` arguments."""
    return CsvFolder(
        args.input, schema, header, args.files_per_trigger, dict(args.option or ())
    )


def topic_from_args(args: Namespace) -> Topic:
    """Build a source topic from the ``TOPIC_OPTIONS`` arguments."""
    return source_topic(
        args, args.topic, args.messages_per_trigger, args.messages_per_file
    )


def source_topic(
    args: Namespace,
    uri: str,
    messages_per_trigger: int | None,
    messages_per_file: int | None,
) -> Topic:
    """Build a source topic with the given message limits and the command's source options."""
    parsed_uri = urlsplit(uri)
    options = dict(args.option or ())
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            parsed_uri.netloc, parsed_uri.path.strip("/"), messages_per_trigger, options
        )
    return FolderTopic(
        uri,
        messages_per_trigger=messages_per_trigger,
        messages_per_file=messages_per_file,
        options=options,
    )


def target_topic(args: Namespace, uri: str) -> Topic:
    """Build a topic to publish to, reusing the source's per-file message limit or Kafka client options."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(uri, messages_per_file=args.messages_per_file)
    client_options = {
        name: value for name, value in args.option or () if name.startswith("kafka.")
    }
    return KafkaTopic(
        parsed_uri.netloc, parsed_uri.path.strip("/"), options=client_options
    )


def read_topic_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Batch-read all messages currently in the topic specified by the ``TOPIC_OPTIONS`` arguments."""
    return topic_from_args(args).read(spark)


def keyed_table(spark: SparkSession, uri: str, spec: TableSpec) -> KeyedTable:
    """Return the Cassandra or Parquet keyed table at ``uri``."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "cassandra":
        return CassandraTable(
            spark,
            parsed_uri.netloc,
            parsed_uri.path.strip("/"),
            spec,
            dict(parse_qsl(parsed_uri.query)),
        )
    return ParquetKeyedTable(spark, uri, spec)


def open_existing_table(spark: SparkSession, uri: str, spec: TableSpec) -> KeyedTable:
    """Open a keyed table for reading. Raise if a Parquet table is missing, so a mistyped path is not read as empty."""
    table = keyed_table(spark, uri, spec)
    if isinstance(table, ParquetKeyedTable) and not table.versions.current():
        raise FileNotFoundError(f"there is no keyed table at {table.location}")
    return table
