"""Tests for schemas, CSV folders, topics and replays."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.support.inputs import timestamp_at, message, make_messages_df
from tests.support.results import get_data_file_mtimes, query_plan, rows
from weirflow.operators.csv_lines import parse_lines
from weirflow.operators.messages import to_messages, with_decoded_text
from weirflow.schemas import (
    HOUSE_SCHEMA,
    MESSAGE_SCHEMA,
    PAIR_SCHEMA,
    POSITION_COLUMNS,
    as_struct,
    load_schema,
    save_schema,
)
from weirflow.session import create_literal_df
from weirflow.sources.csv_folder import CsvFolder, add_line_id
from weirflow.sources.options import UnknownOptionError
from weirflow.sources.replay import (
    TopicReplay,
    assign_balanced_time_slices,
    create_rate_limited_topic,
)
from weirflow.sources.topics import FolderTopic, KafkaTopic
from weirflow.streaming.sinks import to_batch_folders

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def make_text_messages(spark, *texts):
    return to_messages(
        create_literal_df(spark, [(text,) for text in texts], "text string"), "text"
    )


def test_schema_round_trips_through_ddl_struct_and_json(spark, tmp_path):
    struct = as_struct(HOUSE_SCHEMA)
    save_schema(spark, HOUSE_SCHEMA, str(tmp_path / "schema.json"))
    assert (
        load_schema(spark, str(tmp_path / "schema.json"))
        == as_struct(struct)
        == as_struct(struct.json())
    )


def test_csv_folder_skips_only_headers_and_blank_lines(spark, landing):
    landing.add(
        "a.csv",
        "key,value",
        "1,one",
        "",
        "  ",
        "x,bad key",
        "2",
        '3,""',
        r'4,"a, \"b\"",more',
        "5, c ",
        ",",
    )
    landing.add("b.csv", "key,value")
    assert rows(CsvFolder(landing.path, PAIR_SCHEMA).read(spark)) == [
        (None, None),
        (None, "bad key"),
        (1, "one"),
        (2, None),
        (3, None),
        (4, 'a, "b"'),
        (5, " c "),
    ]


def test_csv_parsing_ignores_thousands_of_extra_fields(spark, landing):
    wide_line = "1,one" + ",x" * 21_000
    landing.add("a.csv", wide_line, "2,two")
    assert rows(CsvFolder(landing.path, PAIR_SCHEMA, header=False).read(spark)) == [
        (1, "one"),
        (2, "two"),
    ]
    lines_df = create_literal_df(spark, [(wide_line,)], "line_text string")
    assert rows(parse_lines(lines_df, PAIR_SCHEMA, header=False).drop("line_text")) == [
        (1, "one")
    ]


def test_line_ids_are_deterministic_and_unique(spark, landing):
    landing.add("a.csv", "1,x", "1,y", "1,", ",1", "1,x")
    landing.add("b.csv", "1,x")
    folder = CsvFolder(landing.path, PAIR_SCHEMA, header=False)
    first_ids, second_ids = (
        rows(add_line_id(folder.read(spark, origin=True), "id"), "id") for _ in range(2)
    )
    assert first_ids == second_ids
    assert len(set(first_ids)) == 6


@pytest.mark.parametrize(
    "make_source",
    [
        lambda: CsvFolder("folder", PAIR_SCHEMA, options={"maxFilePerTrigger": 1}),
        lambda: FolderTopic("folder", options={"maxBytePerTrigger": 1}),
        lambda: KafkaTopic("servers", "orders", options={"startingOffset": "latest"}),
    ],
)
def test_misspelled_option_raises_with_suggestion(make_source):
    with pytest.raises(UnknownOptionError, match="did you mean"):
        make_source()


def test_folder_topic_rejects_file_limit_above_trigger_limit():
    with pytest.raises(ValueError, match="messages_per_file"):
        FolderTopic("folder", messages_per_trigger=10, messages_per_file=11)


def test_offsets_continue_across_publishes(spark, output):
    topic = FolderTopic(output, partitions=3)
    topic.publish(make_text_messages(spark, "a", "", "a", "é"))
    topic.publish(make_text_messages(spark, "b", "c", "d"))
    assert rows(topic.read(spark), *POSITION_COLUMNS) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert rows(with_decoded_text(topic.read(spark)), "value_text") == [
        (text,) for text in ["", *"aabcdé"]
    ]
    assert spark.read.parquet(output).dtypes == topic.read(spark).dtypes


def test_publish_respects_messages_per_file(spark, output):
    FolderTopic(output, messages_per_file=2).publish(
        make_text_messages(spark, *"abcdefghijklmnopqrst")
    )
    counts = [
        count
        for (count,) in rows(
            spark.read.parquet(output).groupBy(F.input_file_name()).count(), "count"
        )
    ]
    assert (sum(counts), max(counts)) == (20, 2)


def test_reading_offsets_prunes_other_columns(spark, feed):
    feed.send(message())
    assert "ReadSchema: struct<msg_offset:bigint>" in query_plan(
        feed.topic.read(spark).select("msg_offset")
    )


def test_kafka_topic_reads_from_earliest_offsets(spark, monkeypatch):
    records_df = create_literal_df(
        spark, [(b"k", b"v", "orders", 2, 7, timestamp_at(0), 0)], KAFKA_RECORD_SCHEMA
    )
    load_calls = []
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(
            reader,
            "load",
            lambda _, **options: load_calls.append(options) or records_df,
        )
    topic = KafkaTopic(
        "broker.invalid:9092", "orders", 50, {"kafka.client.id": "tests"}
    )

    for messages_df in (topic.read(spark), topic.read_stream(spark)):
        assert (
            messages_df.schema.simpleString()
            == as_struct(MESSAGE_SCHEMA).simpleString()
        )
        assert rows(messages_df.drop("received_at")) == [
            (7, 2, "orders", b"k", b"v", timestamp_at(0), 0)
        ]
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "tests",
        "subscribe": "orders",
        "startingOffsets": "earliest",
    }
    assert load_calls == [expected, {**expected, "maxOffsetsPerTrigger": 50}]


def test_kafka_topic_publishes_binary_keys_and_values(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options["topic"])),
    )
    KafkaTopic("broker.invalid:9092", "lines").publish(make_text_messages(spark, "é"))
    assert [(rows(df, "key", "value"), topic) for df, topic in save_calls] == [
        ([(None, "é".encode())], "lines")
    ]


@pytest.mark.parametrize("gather", [False, True])
def test_replay_preserves_receive_order_without_splitting_polls(
    spark, output, run, gather
):
    messages_df = make_messages_df(
        spark,
        [message(received=seconds) for seconds in [9, 5, 1, 5, 5, 0, 5, 8, 7, 9, 6, 5]],
    )
    replay = TopicReplay(
        [messages_df],
        assign_balanced_time_slices(messages_df, "received_at", 4),
        f"{output}/slices",
        gather,
    )
    stream_df = replay.topics[0].read_stream(spark)
    replay.feed(
        to_batch_folders(stream_df, f"{output}/seen", replace(run, trigger_seconds=0)),
        replay.slices,
    )
    batches_df = (
        spark.read.parquet(f"{output}/seen")
        .groupBy("batch_id")
        .agg(F.count("*"), F.max("received_at"))
    )
    assert rows(batches_df) == [
        (0, 7, timestamp_at(5)),
        (1, 2, timestamp_at(7)),
        (2, 3, timestamp_at(9)),
    ]


def test_small_message_limit_preserves_sort_parallelism(spark, output):
    create_rate_limited_topic(
        make_messages_df(spark, [message()] * 200),
        POSITION_COLUMNS,
        output,
        messages_per_trigger=10,
        tasks=4,
    )
    assert len({file.name.split("-")[1] for file in get_data_file_mtimes(output)}) == 8
