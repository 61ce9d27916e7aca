"""Test change-line queries against a sequential reference model, using site and edge-case files."""

import pytest
from pyspark.sql.types import StructType
from changeflow.functions.pg_types import to_source_dtypes
from changeflow.operators.lines import parse_lines
from changeflow.queries import tables
from tests import line_samples as made
from tests.line_model import ChangeFilesModel
from tests.support import (
    START_TIME,
    create_df,
    load,
    to_sorted_tuples,
    write_site_tables,
)


def ddl_to_dtypes(ddl: str) -> dict[str, str]:
    dtypes = to_source_dtypes(StructType.fromDDL(ddl))
    return dtypes | {name: "jsonb" for name in dtypes if name == "definition"}


@pytest.fixture(scope="module", params=["site", "unruly"])
def files(request, spark, data_root, tmp_path_factory):
    data_dir = f"{data_root}/sf0.01"
    if request.param == "unruly":
        table_names = [table.split(".") for table in made.SCHEMAS]
        registry = [
            {
                "id": entry_id,
                "db_name": database,
                "schema_name": schema,
                "table_name": table,
            }
            | {
                "is_active": table != "loan",
                "partition_col": "created_at",
                "create_ts": START_TIME,
            }
            for entry_id, (database, schema, table) in enumerate(table_names)
        ]
        catalog = [
            {"table_catalog": database, "table_schema": schema, "table_name": table}
            | {"column_name": "id", "ordinal_position": 1, "data_type": "bigint"}
            | {"in_primary_key": schema != "audit"}
            for database, schema, table in table_names
        ]
        data_dir = write_site_tables(
            tmp_path_factory.mktemp("unruly"),
            change_lines=made.generate_edge_case_rows(),
            merge_registry=registry,
            catalog_columns=catalog,
        )
    return data_dir, ChangeFilesModel(load(data_dir, "change_lines"))


def test_parse_lines_reports_error_for_every_invalid_line(spark):
    invalid_lines_df = create_df(
        spark, [(line,) for line in made.make_invalid_lines()], "line string"
    )
    assert (
        to_sorted_tuples(
            parse_lines(invalid_lines_df).where("problem IS NULL").select("line")
        )
        == []
    )
