"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from changeflow.cli import COMMANDS, main
from changeflow.operators.sheets import GRID_DDL
from changeflow.operators.wal.frames import FRAME_DDL
from tests import frame_samples as made
from tests.support import (
    append_stream_file,
    timestamp_at_hour,
    to_sorted_tuples,
    write_site_tables,
)

CATALOG_ARGS = "--catalog @catalog_columns.parquet"
LOAN_TABLE = "db.public.loan"
ROW_SCHEMA = "id bigint, notes string"
ROWS = [(1, "changed"), (3, "third")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command_line: str, *extra_args: str) -> int:
        args = [
            str(tmp_path / arg[1:]) if arg[0] == "@" else arg
            for arg in command_line.split()
        ]
        return main([*args, *extra_args], spark)

    return run_command


@pytest.fixture
def site(spark, tmp_path) -> str:
    """Write WAL frames, a source table copy, a catalog and a registry; return the shared CLI options."""
    columns = [(1, "id", made.INT8, -1), (0, "notes", made.TEXT, -1)]
    payloads = [
        *(
            made.encode_relation(1, "loan", columns),
            made.encode_relation(2, "unlisted", columns),
            made.encode_begin(1),
        ),
        *(made.insert(1, ["1", "first"]), made.insert(1, ["2", "second"]), made.COMMIT),
        *(
            made.encode_begin(2),
            made.update(1, ["1", "changed"]),
            made.delete(1, ["2", None]),
        ),
        *(made.insert(1, ["3", "third"]), made.insert(2, ["1", "other"]), made.COMMIT),
    ]
    append_stream_file(tmp_path / "frames", made.make_frames(payloads), FRAME_DDL)
    write_source_copy(tmp_path, ROWS)
    entry = {"id": 1, "db_name": "db", "schema_name": "public", "table_name": "loan"}
    registry = [entry | {"is_active": True, "validate_cols": ["notes"]}]
    write_site_tables(
        tmp_path,
        merge_registry=registry,
        catalog_columns=made.make_fuzz_catalog(["db"]),
    )
    return f"--warehouse @warehouse --registry @merge_registry.parquet {CATALOG_ARGS}"


def write_source_copy(base_dir: Path, rows: list[tuple]) -> None:
    records = [{"id": key, "notes": notes} for key, notes in rows]
    append_stream_file(
        base_dir / "copies" / f"{LOAN_TABLE}.parquet", records, "id int, notes string"
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert "usage: changeflow" in capsys.readouterr().out


def test_loads_selected_sheets_and_fails_on_invalid_cells(run, table, tmp_path):
    cells = {"good": ["1"], "bad": ["Jan"], "unchosen": ["3"]}
    grid = [
        {"sheet": s, "exported_at": timestamp_at_hour(0), "row_no": 2, "cells": c}
        for s, c in cells.items()
    ]
    append_stream_file(tmp_path / "exports", grid, GRID_DDL)
    load_command = "load-sheets --input @exports --range A2:A9 --target @table"
    assert run(f"{load_command} --sheets good --schema", "month bigint") == 0
    assert run(f"{load_command} --sheets good bad --schema", "month bigint") == 1
    assert to_sorted_tuples(table.read(), "sheet", "month") == [("good", 1)]
