"""Builders for synthetic messages, topics and files. Message times are seconds from ``BASE_TIME``, in UTC."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from weirflow.schemas import MESSAGE_SCHEMA, as_struct
from weirflow.sources.topics import FolderTopic

BASE_TIME = datetime(2025, 3, 10)
MINUTE, HOUR, DAY = 60, 3600, 86_400


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def order_json(order_id="o1", status="created", customer="c1", **extra_fields) -> str:
    """Build the JSON payload of an order message."""
    payload = {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        **extra_fields,
    }
    return json.dumps(payload, ensure_ascii=False)


def message(
    value: str | bytes | None = "{}",
    received: float = 0,
    sent: float | None = None,
    **columns,
) -> dict:
    """Build a message row. ``sent`` defaults to ``received``."""
    return {
        "msg_partition": 0,
        "topic": "orders",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "sent_at": timestamp_at(received if sent is None else sent),
        "timestamp_type": 0,
        "received_at": timestamp_at(received),
        **columns,
    }


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(as_struct(schema)))


def write_table(path: Path, rows: list[dict], schema: str) -> None:
    pq.write_table(arrow_table(rows, schema), path)


def make_messages_df(spark, messages: list[dict]):
    """Create a DataFrame of messages, defaulting each offset to the message's index in the list."""
    rows = [{"msg_offset": offset, **row} for offset, row in enumerate(messages)]
    return spark.createDataFrame(arrow_table(rows, MESSAGE_SCHEMA))


class LandingDirectory:
    """A directory where files land atomically. By default, each file's mtime is one second after the previous one."""

    def __init__(self, directory: Path) -> None:
        directory.mkdir()
        self.path = str(directory)
        self._clock = time.time() - HOUR

    def add(self, name: str, *lines: str, landed: float | None = None) -> None:
        self.place(name, "".join(f"{line}\n" for line in lines).encode(), landed)

    def place(self, name: str, content: bytes, landed: float | None = None) -> None:
        self._clock += 1
        temp_path = Path(self.path, f".{name}")
        temp_path.write_bytes(content)
        os.utime(temp_path, (self._clock, landed or self._clock))
        temp_path.rename(Path(self.path, name))


class AppendableTopic:
    """A file-backed topic that appends one Parquet file per ``send`` call."""

    def __init__(self, directory: Path) -> None:
        self._landing = LandingDirectory(directory)
        self._next_offset = 0
        self.topic = FolderTopic(self._landing.path)

    def send(self, *messages: dict) -> None:
        rows = [
            {"msg_offset": offset, **row}
            for offset, row in enumerate(messages, self._next_offset)
        ]
        buffer = pa.BufferOutputStream()
        pq.write_table(arrow_table(rows, MESSAGE_SCHEMA), buffer)
        self._landing.place(
            f"from-{self._next_offset}.parquet", buffer.getvalue().to_pybytes()
        )
        self._next_offset += len(rows)


def delete_last_commit(run) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits = [
        path for path in Path(run.checkpoint).glob("*/commits/*") if path.name.isdigit()
    ]
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
