"""Pure Python reference implementation of the frame queries, processing one frame at a time."""

import json
import struct
from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from io import BytesIO
from itertools import compress, groupby

from tests.value_model import INTEGER_TYPES, parse_decimal, try_cast

MESSAGE_FIELDS = (
    *(
        "tx_lsn",
        "commit_ts",
        "xid",
        "relation_oids",
        "relation_name",
        "relation_columns",
    ),
    *("old_kind", "old_cells", "new_cells"),
)
VALUE_COLUMNS = {
    **dict.fromkeys(INTEGER_TYPES, "long_value"),
    **dict.fromkeys(("double precision", "numeric"), "double_value"),
    "sized numeric": "decimal_value",
    "boolean": "bool_value",
    "date": "date_value",
    "timestamp with time zone": "ts_value",
    "timestamp without time zone": "ntz_value",
    "text": "text_value",
}


class PayloadReader(BytesIO):
    def number(self, fmt: str):
        return struct.unpack(f">{fmt}", self.read(struct.calcsize(f">{fmt}")))[0]

    def size(self, fmt: str) -> int:
        if (size := self.number(fmt)) < 0:
            raise ValueError("negative")
        return size

    def marker(self, allowed: str) -> str:
        if (marker := chr(self.number("B"))) not in allowed:
            raise ValueError("wrong marker")
        return marker

    def name(self) -> str:
        return b"".join(iter(lambda: self.number("c"), b"\0")).decode()

    def text(self) -> str:
        return self.number(f"{self.size('i')}s").decode()

    def cells(self) -> list[dict]:
        kinds = (self.marker("nut") for _ in range(self.size("h")))
        return [
            {"kind": kind, "value": self.text() if kind == "t" else None}
            for kind in kinds
        ]


def parse(tag: str, reader: PayloadReader) -> dict:
    message = {}
    if tag == "B":
        message["tx_lsn"] = reader.number("q")
        since_pg_epoch = timedelta(microseconds=reader.number("q"))
        message["commit_ts"] = datetime(2000, 1, 1, tzinfo=UTC) + since_pg_epoch
        message["xid"] = reader.number("I")
    if tag == "T":
        relation_count, _ = reader.size("i"), reader.number("b")
        message["relation_oids"] = [reader.number("i") for _ in range(relation_count)]
    if tag in "RIUD":
        message["relation_oids"] = [reader.number("i")]
    if tag == "R":
        message["relation_name"], _ = f"{reader.name()}.{reader.name()}", reader.number(
            "b"
        )
        message["relation_columns"] = [
            {"is_key": bool(reader.number("b")), "name": reader.name()}
            | {"type_oid": reader.number("i"), "modifier": reader.number("i")}
            for _ in range(reader.size("h"))
        ]
    if tag in "IUD":
        marker = reader.marker({"I": "N", "U": "KON", "D": "KO"}[tag])
        if marker != "N":
            message["old_kind"], message["old_cells"] = marker, reader.cells()
        if marker != "N" and tag == "U":
            reader.marker("N")
        if tag != "D":
            message["new_cells"] = reader.cells()
    return message


@dataclass
class Event:
    frame: dict
    op: str
    table: str
    columns: list[dict]

    @property
    def names(self) -> list[str]:
        return [column["name"] for column in self.columns]

    @property
    def key_only(self) -> bool:
        return self.op in "BD" and self.frame["old_kind"] == "K"

    @property
    def image(self) -> dict[str, dict]:
        """The row image by column name, with unchanged cells filled from a full old tuple."""
        if self.op == "T":
            return {}
        cells = self.frame["old_cells" if self.op in "BD" else "new_cells"]
        if self.frame["old_kind"] == "O":
            pairs = zip(cells, self.frame["old_cells"])
            cells = [old if new["kind"] == "u" else new for new, old in pairs]
        return {
            column["name"]: cell
            for column, cell in zip(self.columns, cells)
            if column["is_key"] or not self.key_only
        }

    @property
    def values(self) -> dict[str, str | None]:
        return {name: cell["value"] for name, cell in self.image.items()}

    def pick(self, *names: str) -> dict:
        return {name: self.frame[name] for name in names}

    @property
    def transaction(self) -> dict:
        return self.pick("__tx_lsn", "__tx_commit_ts", "__tx_id", "__m_ord")

    @property
    def envelope(self) -> dict:
        metadata = self.pick("data_start", "send_time", "data_size", "wal_end").values()
        message = dict(
            zip(("__m_lsn", "__m_send_ts", "__m_size", "__m_wal_end"), metadata)
        )
        return {"__m_op": self.op, **message, **self.transaction}


class CaptureModel:
    def __init__(self, frames: list[dict], catalog: list[dict]):
        self.frames = sorted(frames, key=lambda frame: (frame["source"], frame["seq"]))
        self.type_names = defaultdict(lambda: "text")
        self.keys = defaultdict(list)
        for column in sorted(
            catalog, key=lambda column: column["data_type"], reverse=True
        ):
            self.type_names[column["type_oid"]] = column["data_type"]
        for column in sorted(
            catalog, key=lambda c: (c["ordinal_position"], c["column_name"])
        ):
            if column["in_primary_key"]:
                table = "{table_catalog}.{table_schema}.{table_name}".format(**column)
                self.keys[table].append(column["column_name"])
        self.messages, self.events = [], []
        for _, source_frames in groupby(self.frames, lambda frame: frame["source"]):
            self._follow(source_frames)

    def _follow(self, frames) -> None:
        open_tx, ordinal, relations = None, 0, {}
        for frame in frames:
            tag = chr((frame["payload"] or b"?")[0])
            if tag not in "BRIUDTC":
                continue
            frame = (
                frame
                | dict.fromkeys(MESSAGE_FIELDS)
                | {"tag": tag, "is_malformed": False}
            )
            try:
                frame |= parse(tag, PayloadReader(frame["payload"][1:]))
            except (struct.error, ValueError, OverflowError):
                frame["is_malformed"] = True
            self.messages.append(frame)
            if tag in "BC":
                open_tx = frame if frame["commit_ts"] else None
                ordinal = 0
            elif tag == "R" and not frame["is_malformed"]:
                relations[frame["relation_oids"][0]] = frame
            elif tag != "R":
                ordinal += 1
                frame["relations"] = [
                    relations.get(oid) for oid in frame["relation_oids"] or []
                ]
                if (
                    open_tx
                    and not frame["is_malformed"]
                    and None not in frame["relations"]
                ):
                    frame["__tx_lsn"], frame["__tx_id"] = (
                        open_tx["tx_lsn"],
                        open_tx["xid"],
                    )
                    frame["__tx_commit_ts"], frame["__m_ord"] = (
                        open_tx["commit_ts"],
                        ordinal,
                    )
                    self._emit(frame)

    def _emit(self, frame: dict) -> None:
        tables = {}
        for relation in frame["relations"]:
            tables.setdefault(
                f"{frame['source']}.{relation['relation_name']}", relation
            )
        for table, relation in tables.items():
            if self._fits(frame, relation):
                ops = (
                    "BU" if frame["tag"] == "U" and frame["old_kind"] else frame["tag"]
                )
                self.events += [
                    Event(frame, op, table, relation["relation_columns"]) for op in ops
                ]

    @staticmethod
    def _fits(frame: dict, relation: dict) -> bool:
        tuples = (
            cells
            for cells in (frame["old_cells"], frame["new_cells"])
            if cells is not None
        )
        return all(len(cells) == len(relation["relation_columns"]) for cells in tuples)

    def wal_decode(self):
        output_columns = ("source", "seq", "tag", "is_malformed", *MESSAGE_FIELDS)
        return [
            {name: message[name] for name in output_columns}
            for message in self.messages
        ]

    def relation_lookup(self):
        for frame in self.messages:
            if frame["tag"] not in "IUD" or frame["is_malformed"]:
                continue
            relation = frame["relations"][0]
            columns = relation and relation["relation_columns"]
            yield {
                "source": frame["source"],
                "seq": frame["seq"],
                "relation_oid": frame["relation_oids"][0],
                "relation_seq": relation and relation["seq"],
                "table_fqn": relation
                and f"{frame['source']}.{relation['relation_name']}",
                "column_names": columns and [column["name"] for column in columns],
                "key_columns": columns and [c["name"] for c in columns if c["is_key"]],
                "type_names": columns
                and [self.type_names[c["type_oid"]] for c in columns],
                "width_ok": relation and self._fits(frame, relation),
            }

    def change_row_images(self):
        return [
            event.pick("source", "seq", "__m_ord")
            | {"__m_op": event.op, "table_fqn": event.table, "key_only": event.key_only}
            | {
                "column_names": list(event.values),
                "cell_values": list(event.values.values()),
            }
            | {
                "unchanged_columns": [
                    n for n, cell in event.image.items() if cell["kind"] == "u"
                ]
            }
            for event in self.events
            if event.op != "T"
        ]

    def truncate_fanout(self):
        return [
            event.pick("source", "seq")
            | event.transaction
            | {"table_fqn": event.table, "__m_op": "T"}
            for event in self.events
            if event.op == "T"
        ]

    def stream_tx_assemble(self):
        return [
            event.pick("source", "seq", "tag")
            | event.transaction
            | {"table_fqn": event.table, "column_names": event.names}
            for event in self.events
            if event.op != "B"
        ]

    def typed_log(self, table: str, dtypes: dict[str, str]):
        return [
            event.pick("source", "seq")
            | event.envelope
            | {
                name: try_cast(event.values.get(name), dtype)
                for name, dtype in dtypes.items()
            }
            for event in self.events
            if event.table == f"{event.frame['source']}.{table}"
        ]

    def pg_text_cast(self):
        for event in self.events:
            cells = event.frame["new_cells"] if event.op in "IU" else []
            for position, (column, cell) in enumerate(zip(event.columns, cells), 1):
                if cell["kind"] != "t":
                    continue
                type_name = self.type_names[column["type_oid"]]
                value_column = VALUE_COLUMNS.get(type_name, "text_value")
                value = try_cast(cell["value"], type_name)
                if type_name == "numeric" and column["modifier"] != -1:
                    value_column = "decimal_value"
                    value = parse_decimal(cell["value"], 38, 9)
                yield (
                    event.pick("source", "seq")
                    | {
                        "position": position,
                        "column_name": column["name"],
                        "type_name": type_name,
                    }
                    | dict.fromkeys(VALUE_COLUMNS.values())
                    | {value_column: value, "is_unfit": value is None}
                )

    def wal_capture(self):
        for event in self.events:
            is_json = {
                c["name"]: "json" in self.type_names[c["type_oid"]]
                for c in event.columns
            }
            populated_columns = [
                name
                for name, value in event.values.items()
                if value is not None and not (is_json[name] and value == "null")
            ]
            yield {
                "table_fqn": event.table,
                **event.envelope,
                "filled_columns": populated_columns,
            }

    def unchanged_value_fill(self):
        seen, latest_by_key = set(), {}
        for event in (event for event in self.events if event.op != "B"):
            dedup_key = tuple(event.pick("source", "__tx_lsn", "__m_ord").values())
            is_duplicate = dedup_key in seen
            seen.add(dedup_key)
            if is_duplicate or event.op not in "IU":
                continue
            new, old = event.frame["new_cells"], event.frame["old_cells"]
            key_mask = [column["is_key"] for column in event.columns]
            key, old_key = (
                (event.table, *(cell["value"] for cell in compress(cells, key_mask)))
                for cells in (new, old or new)
            )
            previous_values = latest_by_key.get(old_key, {})
            known_values = {}
            for position, (name, cell) in enumerate(event.image.items(), 1):
                filled_from = "unknown"
                if cell["kind"] != "u":
                    filled_from, known_values[name] = "old_tuple", cell["value"]
                elif name in previous_values:
                    filled_from, known_values[name] = (
                        "earlier_change",
                        previous_values[name],
                    )
                if event.op == "U" and new[position - 1]["kind"] == "u":
                    yield (
                        event.pick("source", "seq")
                        | {
                            "position": position,
                            "column_name": name,
                            "table_fqn": event.table,
                        }
                        | {"value": known_values.get(name), "filled_from": filled_from}
                    )
            latest_by_key[key] = known_values

    def _replayed(self, events: list[Event]) -> dict[str, dict[tuple, dict]]:
        """Replay the events and return the rows by key for each table with a primary key.

        Duplicate changes are resolved by keeping the first occurrence in ``events``.
        """
        deduplicated = {}
        for event in events:
            if self.keys[event.table]:
                position = event.pick("__tx_lsn", "__m_ord").values()
                deduplicated.setdefault((event.table, *position, event.op), event)

        def message_order(event: Event) -> tuple:
            return (
                event.table,
                *event.pick("__tx_commit_ts", "__tx_lsn", "__m_ord").values(),
            )

        def get_key(event: Event) -> tuple:
            return tuple(map(event.values.get, self.keys[event.table]))

        tables = defaultdict(dict)
        ordered = sorted(
            deduplicated.values(), key=lambda event: (message_order(event), event.op)
        )
        for (table, *_), message_events in groupby(ordered, message_order):
            rows, removed = tables[table], {}
            for event in message_events:
                if event.op == "T":
                    rows.clear()
                elif event.op in "BD":
                    removed[get_key(event)] = rows.pop(get_key(event), {})
                elif None not in get_key(event):
                    before_event = (
                        replace(event, op="B") if event.frame["old_kind"] else event
                    )
                    previous_values = removed.get(get_key(before_event)) or rows.get(
                        get_key(before_event), {}
                    )
                    rows[get_key(event)] = {
                        name: (
                            previous_values.get(name)
                            if cell["kind"] + event.op == "uU"
                            else cell["value"]
                        )
                        for name, cell in event.image.items()
                    }
        return tables

    def wal_to_replica(self):
        return [
            {"table_fqn": table, "key_values": key}
            | {"column_names": list(row), "cell_values": list(row.values())}
            for table, rows in self._replayed(self.events).items()
            for key, row in rows.items()
        ]

    def wal_to_warehouse(self, registry: list[dict], cutoff: datetime):
        fqn_template = "{db_name}.{schema_name}.{table_name}"
        active_tables = {
            fqn_template.format(**entry) for entry in registry if entry["is_active"]
        }
        eligible_events = [
            e
            for e in self.events
            if e.table in active_tables and e.frame["__tx_commit_ts"] <= cutoff
        ]
        columns = {
            (event.table, c["name"]): c
            for event in eligible_events
            for c in event.columns
        }
        eligible_events.sort(key=lambda event: event.frame["send_time"])
        for table, rows in self._replayed(eligible_events).items():
            main_table = "{}.{}__{}".format(*table.split(".", 2))
            for key, row in rows.items():
                for name, text in row.items():
                    value_column, value = self._stored_value(columns[table, name], text)
                    if value is not None:
                        yield (
                            {
                                "main_table": main_table,
                                "key_values": key,
                                "column_name": name,
                            }
                            | dict.fromkeys([*VALUE_COLUMNS.values(), "json_value"])
                            | {value_column: value}
                        )

    def _stored_value(self, column: dict, text: str | None) -> tuple[str, object]:
        type_name = self.type_names[column["type_oid"]]
        if "json" in type_name:
            return "json_value", text and json.loads(text)
        if type_name == "numeric" and column["modifier"] != -1:
            dtype = "numeric({},{})".format(*divmod(column["modifier"] - 4, 1 << 16))
            return "decimal_value", try_cast(text, dtype)
        return VALUE_COLUMNS.get(type_name, "text_value"), try_cast(text, type_name)

    def stream_lag_metrics(self):
        commits = {(m["source"], m["seq"]): m["commit_ts"] for m in self.messages}
        windows = defaultdict(list)
        for frame in self.frames:
            windows[frame["source"], frame["send_time"].replace(microsecond=0)].append(
                frame
            )
        for (source, start), frames in windows.items():
            commit_times = (commits.get((source, frame["seq"])) for frame in frames)
            latest_ts = max(filter(None, commit_times), default=None)
            yield {
                "source": source,
                "tick_start": start,
                "message_count": len(frames),
                "max_lsn": max(frame["data_start"] for frame in frames),
                "newest_commit_ts": latest_ts,
                "delay_seconds": latest_ts
                and (start + timedelta(seconds=1) - latest_ts).total_seconds(),
            }
