"""Test data builder for a small shop with hand-written messages. All data is synthetic."""

import json
from collections import defaultdict
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import Inputs, Settings, Warehouse
from tallyhouse.sources.inputs import (
    CHANGE_TOPIC,
    LINE_TOPIC,
    LOG_TOPIC,
    RULE_TABLE,
    STORED_TABLES,
)
from tallyhouse.sources.rules import RULE_FIELDS

# 2024-03-01 00:00:00 UTC. Tests specify times as offsets in seconds from this timestamp.
BASE_EPOCH_SECONDS = 1_709_251_200
SECONDS_PER_DAY = 86_400
TOPICS = (LOG_TOPIC, CHANGE_TOPIC, LINE_TOPIC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_id": pa.int64(),
        "msg_time": _TIMESTAMP_TYPE,
        "msg_key": pa.string(),
        "msg_value": pa.string(),
    }
)
_RULE_TYPE = pa.struct(dict.fromkeys(RULE_FIELDS, pa.string()))
_RULE_HISTORY_SCHEMA = pa.schema(
    {
        "change_id": pa.int64(),
        "change_time": _TIMESTAMP_TYPE,
        "op": pa.string(),
        "before_row": _RULE_TYPE,
        "after_row": _RULE_TYPE,
    }
)
_SEED_ROWS = {
    "base_dic": [
        ("2401", "search"),
        ("2402", None),
        ("1101", "card"),
        ("1501", "money back"),
        ("1301", "broken"),
    ],
    "dim_sku_info": [
        ("1", "kettle", "1", "1", "1", "120.00"),
        ("2", "手机", "2", "2", "2", " 99.995 "),
        ("3", None, "9", None, "3", "n/a"),
        ("4", "cap", "1", "3", "9", None),
    ],
    "dim_spu_info": [("1", "kitchen"), ("2", None)],
    "dim_base_trademark": [("1", "Acme"), ("2", "云青"), ("3", "acme"), ("4", None)],
    "dim_base_category1": [("1", "home")],
    "dim_base_category2": [("1", "cooking", "1"), ("2", "phones", "9")],
    "dim_base_category3": [
        ("1", "手机", "1"),
        ("2", "手机壳", "2"),
        ("3", "壳云", None),
        ("4", "", "1"),
    ],
    "dim_base_province": [
        ("1", "North", "100"),
        ("2", "North", "200"),
        ("3", None, None),
    ],
}


def timestamp_at(offset_seconds: float) -> datetime:
    return datetime.fromtimestamp(BASE_EPOCH_SECONDS + offset_seconds, UTC)


def clock(offset_seconds: float) -> str:
    return timestamp_at(offset_seconds).strftime("%Y-%m-%d %H:%M:%S")


def _write(path: Path, rows: list[tuple], schema: pa.Schema) -> None:
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.replace(path)


class Shop:
    """Buffers messages and writes them to their topics as new Parquet files."""

    def __init__(self, base_dir: Path):
        self.inputs = base_dir / "inputs"
        self.root = base_dir / "warehouse"
        self.pending = defaultdict(list)
        self._history = []
        self._numbers = count(1)
        for topic in TOPICS:
            (self.inputs / f"{topic}.parquet").mkdir(parents=True)
        for name, rows in _SEED_ROWS.items():
            self.store(name, rows)
        _write(self.inputs / f"{RULE_TABLE}.parquet", [], _RULE_HISTORY_SCHEMA)

    @property
    def folder(self) -> str:
        return str(self.inputs)

    def warehouse(self, spark, copy_to=(), **settings) -> Warehouse:
        return Warehouse(
            Inputs(spark, self.folder), str(self.root), Settings(**settings), copy_to
        )

    def store(self, name: str, rows: list[tuple]) -> None:
        _write(
            self.inputs / f"{name}.parquet",
            rows,
            pa.schema(dict.fromkeys(STORED_TABLES[name], pa.string())),
        )

    def rule(self, op: str, *values: str | None, at: float = -SECONDS_PER_DAY) -> None:
        """Append a change to the rule history. It is visible immediately, without calling ``deliver``."""
        rule = dict(zip(RULE_FIELDS, values)) if values else None
        before, after = (rule, None) if op == "d" else (None, rule)
        self._history.append(
            (len(self._history) + 1, timestamp_at(at), op, before, after)
        )
        _write(
            self.inputs / f"{RULE_TABLE}.parquet", self._history, _RULE_HISTORY_SCHEMA
        )

    def send(
        self,
        topic: str,
        value: dict | str | None,
        key: str | None = None,
        arrival: float = 0,
    ) -> int:
        msg_id = next(self._numbers) * 10
        payload = json.dumps(value) if isinstance(value, dict) else value
        self.pending[topic].append((msg_id, timestamp_at(arrival), key, payload))
        return msg_id

    def log(
        self, at: float, mid: str = "m1", common: dict | None = None, **sections
    ) -> int:
        record = {
            "common": {"mid": mid, **(common or {})},
            **sections,
            "ts": BASE_EPOCH_SECONDS * 1000 + int(at * 1000),
        }
        return self.send(LOG_TOPIC, record, mid, at)

    def view(
        self,
        at: float,
        mid: str = "m1",
        page_id: str = "home",
        common: dict | None = None,
        **page,
    ) -> int:
        return self.log(at, mid, common, page={"page_id": page_id, **page})

    def search(self, at: float, phrase: str, **common) -> int:
        return self.view(
            at,
            "m1",
            "good_list",
            common,
            last_page_id="search",
            item_type="keyword",
            item=phrase,
        )

    def change(
        self, at: int, table: str, kind: str = "insert", old: dict | None = None, **data
    ) -> int:
        change = {
            "database": "shop",
            "table": table,
            "type": kind,
            "ts": BASE_EPOCH_SECONDS + at,
            "data": data,
            "old": old,
        }
        return self.send(CHANGE_TOPIC, change, table, at)

    def order(
        self, at: int, order_id: int, amount: str = "10.00", user_id: int = 1
    ) -> None:
        """Queue inserts for an order and a single order line with the same id."""
        self.change(
            at,
            "order_info",
            id=order_id,
            user_id=user_id,
            province_id=1,
            total_amount=amount,
        )
        order_line = {
            "sku_id": 1,
            "sku_num": 1,
            "order_price": amount,
            "split_total_amount": amount,
            "source_type": "2401",
        }
        self.change(at, "order_detail", id=order_id, order_id=order_id, **order_line)

    def version(self, at: int, line_id: str, **fields) -> int:
        return self.send(
            LINE_TOPIC,
            {"id": line_id, **fields, "ts": BASE_EPOCH_SECONDS + at},
            line_id,
            at,
        )

    def deliver(self, fraction: float = 1) -> None:
        """Flush the oldest ``fraction`` of each topic's pending messages to a new Parquet file."""
        for topic in TOPICS:
            pending_messages = self.pending[topic]
            batch_size = int(len(pending_messages) * fraction)
            _write(
                self.inputs / f"{topic}.parquet" / f"{next(self._numbers)}.parquet",
                pending_messages[:batch_size],
                _MESSAGE_SCHEMA,
            )
            del pending_messages[:batch_size]

    def run(self, spark, job_type, **settings):
        """Flush pending messages and process the backlog with a new instance of the job."""
        self.deliver()
        return job_type(self.warehouse(spark, **settings)).catch_up()
