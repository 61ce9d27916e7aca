"""Schemas and readers for the input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.model import ENVELOPE_SCHEMA
from changeflow.operators.sheets import GRID_DDL
from changeflow.operators.wal.frames import FRAME_DDL
from changeflow.runtime import apply_required_settings, scratch_path
from changeflow.sources.table import Table
from changeflow.sources.warehouse import TableLookup, Warehouse
from changeflow.streaming.runner import parquet_stream

_ENVELOPE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ENVELOPE_SCHEMA
)
_LINES_DDL = "file_name string, line_no int, arrived_at timestamp, line string"
_COMMON_COLUMNS_DDL = "id bigint, created_at timestamp, updated_at timestamp"
USER_DDL = (
    f"{_COMMON_COLUMNS_DDL}, username string, email string, password string, last_login timestamp, "
    "is_active boolean"
)
LOAN_DDL = (
    f"{_COMMON_COLUMNS_DDL}, user_id bigint, product_id bigint, interest_rate bigint, amount decimal(10,2), "
    "interest decimal(10,2), duration bigint, first_due_date date, last_due_date date, "
    "is_paid_off boolean"
)
WIDENED_LOAN_DDL = f"{LOAN_DDL}, channel string, notes string"
REPAYMENT_DDL = f"{_COMMON_COLUMNS_DDL}, loan_id bigint, amount decimal(10,2)"
SAVED_QUESTION_DDL = (
    "id bigint, created_at timestamp, name string, definition string, description string, "
    "avg_runtime double, refresh_at string, last_run timestamp_ntz, archived boolean, "
    "score double, public_uuid string"
)

SCHEMAS = {
    "wal_frames": FRAME_DDL,
    "change_lines": _LINES_DDL,
    "drift_lines": _LINES_DDL,
    "user_log": f"{_ENVELOPE_DDL}, {USER_DDL}",
    "loan_log": f"{_ENVELOPE_DDL}, {LOAN_DDL}",
    "repayment_log": f"{_ENVELOPE_DDL}, {REPAYMENT_DDL}",
    "app_users": USER_DDL,
    "loans": LOAN_DDL,
    "repayments": REPAYMENT_DDL,
    "sheet_rows": GRID_DDL,
    "bi_collections": "id bigint, location string, name string, description string",
    "catalog_columns": (
        "table_catalog string, table_schema string, table_name string, table_type string, "
        "column_name string, ordinal_position int, data_type string, type_oid bigint, "
        "in_primary_key boolean"
    ),
    "merge_registry": (
        "id bigint, db_name string, schema_name string, table_name string, is_active boolean, "
        "partition_col string, cluster_cols array<string>, validate_cols array<string>, "
        "last_cutoff_ts timestamp, create_ts timestamp, update_ts timestamp"
    ),
}

PRIMARY_KEY = ("id",)
LOG_TABLES = {
    "lending.public.user": "user_log",
    "lending.public.loan": "loan_log",
    "lending.public.repayment": "repayment_log",
}
SNAPSHOT_TABLES = {
    "lending.public.user": "app_users",
    "lending.public.loan": "loans",
    "lending.public.repayment": "repayments",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# Snapshot time of the source tables, and the cutoff of that morning's merge.
SNAPSHOT_TS = parse_utc("2024-02-01 07:00")
LAST_MIDNIGHT = parse_utc("2024-02-01")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        apply_required_settings(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return parquet_stream(
        apply_required_settings(spark), f"{data_dir}/{name}.parquet", SCHEMAS[name]
    )


def read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read(spark, data_dir, name) for name in LOG_TABLES.values()}


def make_table_lookup(
    spark: SparkSession, data_dir: str, names_by_fqn: dict[str, str]
) -> TableLookup:
    """Build a DataFrame lookup by source table name from ``LOG_TABLES`` or ``SNAPSHOT_TABLES``."""
    return {
        table_fqn: read(spark, data_dir, name)
        for table_fqn, name in names_by_fqn.items()
    }.get


def log_schema(payload_ddl: str) -> StructType:
    return StructType.fromDDL(f"{_ENVELOPE_DDL}, {payload_ddl}")


def create_scratch_table(spark: SparkSession, label: str) -> Table:
    return Table(spark, scratch_path(spark, label))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))
