"""End-to-end tests of every CLI command against the small edge-case tables."""

import os
import shlex
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

import weirflow
from tests.support.results import rows, sql_rows, read_parquet_rows
from weirflow import cli
from weirflow.cli.arguments import (
    keyed_table,
    stream_run_from_args,
    target_topic,
    topic_from_args,
)
from weirflow.cli.tables import TABLE_SPECS
from weirflow.plans import audits, customers, enrichment, orders, topics, windowed
from weirflow.schemas import as_struct, load_schema
from weirflow.sources.tables import read_table
from weirflow.sources.topics import KafkaTopic
from weirflow.stores.keyed import (
    CassandraTable,
    ParquetKeyedTable,
    TruncationNotConfirmedError,
)

ORDER_TOPIC_ARGS = "--topic {data}/order_messages.parquet"
ARCHIVE_ARGS = "--archive {data}/order_archive.parquet"
NAMES_ARGS = "--names {work}/names"
RUN_ONCE_ARGS = "--checkpoint {work}/checkpoint --once"
STATEFUL_ARGS = f"{RUN_ONCE_ARGS} --state-partitions 2"


@pytest.fixture
def command(spark, odd_tables, landing, tmp_path):
    """Return a CLI runner that expands the {data}, {landing} and {work} directory placeholders."""

    def run(line):
        argv = [
            arg.format(data=odd_tables, landing=landing.path, work=tmp_path)
            for arg in shlex.split(line)
        ]
        if "--names" in argv:
            run(
                "tables upsert --table {work}/names --input {data}/customer_names.parquet"
            )
        cli.run(spark, cli.build_parser().parse_args(argv))

    return run


@pytest.fixture
def table(spark, output):
    return lambda kind: ParquetKeyedTable(spark, output, TABLE_SPECS[kind]).read()


def first_words(value):
    return "-".join(value.split()[:2]) if value[0].islower() else ""


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        (f"orders archive {RUN_ONCE_ARGS}", orders.ARCHIVED_ORDERS_SQL),
        (
            f"orders live-table --name from_command_line {RUN_ONCE_ARGS}",
            orders.ARCHIVED_ORDERS_SQL,
        ),
        (f"orders route {RUN_ONCE_ARGS}", orders.ROUTED_ORDERS_SQL),
        (f"orders validate {RUN_ONCE_ARGS}", orders.ARCHIVED_ORDERS_SQL),
        (f"orders drop-resent {STATEFUL_ARGS}", orders.STATUS_CHANGES_SQL),
        (
            f"orders join-names {NAMES_ARGS} {RUN_ONCE_ARGS}",
            enrichment.ENRICHED_ORDERS_SQL,
        ),
        (
            f"orders join-archive {ARCHIVE_ARGS} {RUN_ONCE_ARGS}",
            enrichment.ARCHIVED_STATUSES_SQL,
        ),
        (
            f"orders join-items --items {{data}}/order_item_messages.parquet {STATEFUL_ARGS}",
            enrichment.ITEM_MATCHES_SQL,
        ),
        (
            f"windows label --length '1 minute' --slide '30 seconds' {RUN_ONCE_ARGS}",
            windowed.SLIDING_LABELS_SQL,
        ),
        (f"windows dedup-by-instant {STATEFUL_ARGS}", windowed.DEDUP_BY_TIMESTAMP_SQL),
        (
            f"windows dedup-by-window {STATEFUL_ARGS} --state-on-heap",
            windowed.TUMBLING_STATUSES_SQL,
        ),
        (f"windows append-counts {STATEFUL_ARGS}", windowed.CLOSED_MINUTE_COUNTS_SQL),
        (f"windows log-counts {STATEFUL_ARGS}", windowed.HOURLY_DISTINCT_SQL),
    ],
    ids=first_words,
)
def test_streams_to_parquet(spark, command, odd_tables, output, line, statement):
    command(f"{line} {ORDER_TOPIC_ARGS} --output {output}")
    assert spark.read.parquet(output).count() == len(sql_rows(odd_tables, statement))


@pytest.mark.parametrize(
    ("line", "kind", "statement"),
    [
        (
            f"orders count-routes {RUN_ONCE_ARGS}",
            "route-counts",
            orders.ROUTE_COUNTS_SQL,
        ),
        (
            f"orders keep-states {RUN_ONCE_ARGS}",
            "order-states",
            orders.LATEST_STATES_SQL,
        ),
        (
            f"orders keep-customers {NAMES_ARGS} {RUN_ONCE_ARGS}",
            "customer-by-order",
            enrichment.CUSTOMER_BY_ORDER_SQL,
        ),
        (
            f"orders keep-customers --plain {NAMES_ARGS} {RUN_ONCE_ARGS}",
            "plain-customer-by-order",
            enrichment.CUSTOMER_BY_ORDER_SQL,
        ),
        (
            f"orders fan-out --archive {{work}}/a --target {{work}}/t --delivered {{work}}/d {NAMES_ARGS} {RUN_ONCE_ARGS}",
            "customer-by-order",
            enrichment.CUSTOMER_BY_ORDER_SQL,
        ),
        (
            f"windows keep-counts --mode complete {STATEFUL_ARGS}",
            "window-counts",
            windowed.MINUTE_COUNTS_SQL,
        ),
        (
            f"windows keep-status-counts {STATEFUL_ARGS}",
            "status-counts",
            windowed.STATUS_COUNTS_SQL,
        ),
        (
            f"windows estimate-distinct {STATEFUL_ARGS}",
            "distinct-estimates",
            windowed.HOURLY_DISTINCT_SQL,
        ),
    ],
    ids=first_words,
)
def test_streams_to_keyed_tables(
    command, odd_tables, output, table, line, kind, statement
):
    command(f"{line} {ORDER_TOPIC_ARGS} --table {output}")
    expected = sql_rows(odd_tables, statement)
    assert [row[0] for row in rows(table(kind))] == [row[0] for row in expected]


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        (f"topics dump {ORDER_TOPIC_ARGS}", topics.TOPIC_DUMP_SQL),
        (
            f"topics size {ORDER_TOPIC_ARGS}",
            f"{topics.TOPIC_SIZES_SQL} HAVING topic = 'orders'",
        ),
        (f"topics gaps {ORDER_TOPIC_ARGS}", topics.OFFSET_GAPS_SQL),
        (f"topics late {ORDER_TOPIC_ARGS}", topics.LATE_MESSAGES_SQL),
        (f"topics delays {ORDER_TOPIC_ARGS}", topics.LATE_COUNTS_SQL),
        (
            f"orders unknown-customers {ORDER_TOPIC_ARGS} {NAMES_ARGS}",
            audits.UNKNOWN_CUSTOMERS_SQL,
        ),
        (
            f"orders delivery-totals {ORDER_TOPIC_ARGS} {NAMES_ARGS}",
            audits.DELIVERY_TOTALS_SQL,
        ),
        (
            f"orders reconcile {ORDER_TOPIC_ARGS} {ARCHIVE_ARGS}",
            audits.STATUS_RECONCILIATION_SQL,
        ),
        ("plans run --name user_id_lookups --data {data}", customers.USER_LOOKUPS_SQL),
    ],
    ids=first_words,
)
def test_reports_can_be_saved(spark, command, odd_tables, output, line, statement):
    command(f"{line} --save {output}")
    assert read_parquet_rows(spark, output) == sql_rows(odd_tables, statement)


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        (f"topics offsets {ORDER_TOPIC_ARGS}", "latest_offset"),
        (f"topics offsets {ORDER_TOPIC_ARGS} --explain", "HashAggregate"),
        (f"topics lag {ORDER_TOPIC_ARGS} --percent 75", "|75 "),
        (f"topics retention {ORDER_TOPIC_ARGS} --hours 24", "expired_count"),
        (f"orders busiest {ORDER_TOPIC_ARGS} --show 1", "|hot "),
        ("plans describe", "orders_route_counts: Count"),
    ],
)
def test_reports_are_printed(command, capsys, line, printed):
    command(line)
    assert printed in capsys.readouterr().out


def test_watch_commits_micro_batch(command, tmp_path):
    command(f"orders watch {ORDER_TOPIC_ARGS} {RUN_ONCE_ARGS}")
    assert list(tmp_path.glob("checkpoint/*/commits/0"))


def test_published_lines_can_be_republished_archived_and_deduplicated(
    spark, command, landing, output
):
    landing.add("orders.txt", '{"order_id": "a"}', "no JSON")
    command("topics publish --input {landing} --topic {work}/first")
    command(
        "orders republish --topic {work}/first --target {work}/second --checkpoint {work}/one --once"
    )
    command(
        "orders archive --topic {work}/second --output {work}/archive --checkpoint {work}/two --once"
    )
    command(f"orders remove-replays --archive {{work}}/archive --output {output}")
    assert read_parquet_rows(spark, output, "order_id", "copy_count") == [
        (None, 1),
        ("a", 1),
    ]


def test_rate_limit_applies_to_republished_topic_and_shows_in_progress(
    spark, command, landing, output, capsys
):
    landing.add("orders.txt", *["{}"] * 120)
    command("topics publish --input {landing} --topic {work}/a")
    command(
        "orders republish --topic {work}/a --target {work}/b --messages-per-file 50 --checkpoint {work}/c --once"
    )
    rate_limit_args = (
        "--topic {work}/b --messages-per-trigger 50 --messages-per-file 50"
    )
    command(
        f"orders archive {rate_limit_args} --output {{work}}/archive --progress {{work}}/progress --explain {RUN_ONCE_ARGS}"
    )
    stdout = capsys.readouterr().out
    assert "order_status: string" in stdout and "Physical Plan" in stdout
    command(f"streams progress --input {{work}}/progress --save {output}")
    assert read_parquet_rows(spark, output, "input_rows") == [(20,), (50,), (50,)]


def test_item_join_rate_limits_each_topic_independently(
    spark, command, landing, output
):
    landing.add("orders.txt", *['{"order_id": "a"}'] * 6)
    command(
        "topics publish --input {landing} --topic {work}/both --messages-per-file 3"
    )
    rate_limit_args = "--messages-per-file 3 --messages-per-trigger 3 --items-per-trigger 6 --progress {work}/progress"
    command(
        f"orders join-items --topic {{work}}/both --items {{work}}/both {rate_limit_args} --output {{work}}/out {STATEFUL_ARGS}"
    )
    command(f"streams progress --input {{work}}/progress --save {output}")
    assert read_parquet_rows(spark, output, "batch_id", "input_rows")[:2] == [
        (0, 9),
        (1, 3),
    ]


def test_trains_model_with_custom_features_and_target(spark, command, output, tmp_path):
    spark.range(50).selectExpr(
        "id AS row_id", "id AS area", "7 + 2 * id AS rent"
    ).write.parquet(f"{tmp_path}/flats")
    path_args = (
        "--input {work}/flats --models {work}/models --set-aside {work}/unusable"
    )
    command(
        f"models train-price {path_args} --name model_1 --features area --target rent --save {output}"
    )
    assert dict(read_parquet_rows(spark, output)) == pytest.approx(
        {"area": 2, "intercept": 7}, abs=0.05
    )


def test_ingests_stream_with_inferred_schema(spark, command, landing, output, tmp_path):
    landing.add("a.csv", "size,weight", "1,2", "3,4.5")
    command("feeds infer-schema --input {landing} --schema {work}/schema.json")
    assert load_schema(spark, f"{tmp_path}/schema.json") == as_struct(
        "size int, weight double"
    )
    command(
        f"feeds ingest --input {{landing}} --schema {{work}}/schema.json --header --output {output} {RUN_ONCE_ARGS}"
    )
    assert read_parquet_rows(spark, output) == [(1, 2.0, "a.csv"), (3, 4.5, "a.csv")]


@pytest.mark.parametrize(
    "line",
    [
        "load-categories",
        "load-new-categories --checkpoint {work}",
        f"stream-categories {RUN_ONCE_ARGS}",
        "backfill-categories",
    ],
)
def test_category_loads(spark, command, landing, output, line):
    landing.add("a.csv", "name;english", "toys;playthings")
    command(f"feeds {line} --input {{landing}} --option sep=; --output {output}")
    assert [row[:2] for row in read_parquet_rows(spark, output)] == [
        ("toys", "playthings")
    ]


def test_upserts_latest_translation(command, landing, output, table):
    landing.add("a.csv", "name,english", "toys,old", "toys,new")
    command(
        f"feeds keep-translations --input {{landing}} --table {output} {RUN_ONCE_ARGS}"
    )
    assert rows(table("translations"), "product_category_name_english") == [("new",)]


def test_keyed_table_can_be_written_queried_and_compacted(
    spark, command, odd_tables, output, table, capsys
):
    write_args = f"--table {output} --input {{data}}/customer_name_writes.parquet --last-by write_id"
    with pytest.raises(TruncationNotConfirmedError):
        command(f"tables overwrite {write_args}")
    command(f"tables overwrite {write_args} --confirm-truncate")
    assert rows(table("customer-names")) == sql_rows(
        odd_tables, customers.LATEST_NAME_WRITES_SQL
    )

    command(f"tables set-name --table {output} --cid c1 --full-name Renamed")
    command(f"tables compact --table {output}")
    command(f"tables find --table {output} --among c1 absent --save {output}-found")
    assert read_parquet_rows(spark, f"{output}-found") == [("c1", "Renamed")]
    command(f"tables preview --table {output}")
    assert "Renamed" in capsys.readouterr().out


def test_missing_table_raises_file_not_found(command):
    with pytest.raises(FileNotFoundError, match="no keyed table"):
        command("tables find --table {work}/misspelled")


def test_numeric_key_range_filter_is_pushed_down(command, output, capsys):
    command(
        f"tables upsert --kind users --table {output} --input {{data}}/users_many.parquet"
    )
    command(
        f"tables find --kind users --table {output} --between 9 5000000000 --explain"
    )
    assert "LessThanOrEqual(user_id,5000000000)" in capsys.readouterr().out


def test_price_models_are_trained_from_csv_and_applied(
    spark, command, odd_tables, output, tmp_path, capsys
):
    read_table(spark, odd_tables, "house_prices").drop("row_id").write.csv(
        f"{tmp_path}/sales", header=True
    )
    training_args = "--input {work}/sales --format csv --models {work}/models --set-aside {work}/unusable"
    command(f"models train-price {training_args} --name model_1")
    command(f"models compare-prices {training_args}")
    assert "model_5" in capsys.readouterr().out
    scoring_args = (
        "--input {work}/sales --model {work}/models/model_2 --set-aside {work}/unpriced"
    )
    command(f"models price-houses {scoring_args} --output {output} {RUN_ONCE_ARGS}")
    assert (
        len(read_parquet_rows(spark, output, "prediction"))
        + len(read_parquet_rows(spark, f"{tmp_path}/unpriced", "line_id"))
        == 600
    )


def test_potability_model_is_trained_and_applied(command, landing, output, table):
    command(
        "models train-potability --input {data}/water_samples.parquet --model {work}/m --set-aside {work}/unusable"
    )
    landing.add("a.csv", "header", ",40,400,4000,,40,400,,4,")
    scoring_args = "--input {landing} --model {work}/m --set-aside {work}/unscored"
    command(f"models score-water {scoring_args} --table {output} {RUN_ONCE_ARGS}")
    assert rows(table("predictions"), "prediction") == [(1.0,)]


def test_uri_scheme_selects_connector_and_default_trigger_is_processing_time(spark):
    line = "orders republish --topic kafka://a.invalid:1,b.invalid:2/in --target kafka://c.invalid:3/out --checkpoint c"
    args = cli.build_parser().parse_args(
        [*line.split(), "--messages-per-trigger", "50", "--option", "minPartitions=9"]
    )
    assert topic_from_args(args) == KafkaTopic(
        "a.invalid:1,b.invalid:2", "in", 50, {"minPartitions": "9"}
    )
    assert target_topic(args, args.target) == KafkaTopic("c.invalid:3", "out")
    assert stream_run_from_args(args).trigger_seconds == 10
    assert isinstance(
        keyed_table(spark, "cassandra://shop/names", TABLE_SPECS["customer-names"]),
        CassandraTable,
    )


def test_streaming_command_runs_until_sigterm(spark, output, tmp_path):
    line = f"-m weirflow feeds ticks --rows-per-second 50 --trigger 1 --output {output} --checkpoint {tmp_path}/c"
    environment = {**os.environ, "PYTHONPATH": str(Path(weirflow.__file__).parents[1])}
    with subprocess.Popen(
        [sys.executable, *line.split()], cwd=tmp_path, env=environment
    ) as process:
        deadline = time.monotonic() + 120
        while (
            not Path(output, "_spark_metadata", "2").exists()
            and time.monotonic() < deadline
        ):
            assert process.poll() is None
            time.sleep(0.2)
        process.send_signal(signal.SIGTERM)
        assert process.wait(60) == 0
    flags = read_parquet_rows(spark, output, "tick_value", "is_jubilee")
    assert flags[:6] == [
        (0, "true"),
        (2, "false"),
        (4, "false"),
        (6, "false"),
        (8, "false"),
        (10, "true"),
    ]
