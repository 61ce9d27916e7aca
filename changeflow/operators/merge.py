"""Merge changes into a table's current rows and diff two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import DoubleType, NumericType, StringType, StructType

from changeflow.functions.columns import (
    quoted_col,
    differing_fields,
    empty_string_array,
    quoted,
    struct_of,
)
from changeflow.model import RAW_VALUES, COMMIT_TS, OP, ORDINAL, SEND_TS, TX_ID, TX_LSN
from changeflow.operators.lines import format_value
from changeflow.operators.replay import is_truncate, filter_keyed_changes, last_per_key

LEGACY_ORDER = (COMMIT_TS, TX_ID, ORDINAL, TX_LSN, OP, SEND_TS)


def replace_rows_by_key(
    target_df: DataFrame, keys_df: DataFrame, new_rows_df: DataFrame
) -> DataFrame:
    """Drop target rows that match ``keys_df`` and append ``new_rows_df``; new columns go last."""
    unmatched_df = target_df.join(keys_df, keys_df.columns, "left_anti").selectExpr(
        *map(quoted, target_df.columns)
    )
    return unmatched_df.unionByName(new_rows_df, allowMissingColumns=True)


def widen_keys_to_string(
    changes_df: DataFrame, keys: Sequence[str], target_schema: StructType
) -> DataFrame:
    """Widen a key column to string if its type cannot represent every key, so no rows are lost.

    A key that is already a string in ``target_schema`` remains a string.
    """
    non_string_keys = [
        key for key in keys if changes_df.schema[key].dataType != StringType()
    ]
    if not non_string_keys or RAW_VALUES not in changes_df.columns:
        return changes_df
    string_columns = {
        field.name for field in target_schema if field.dataType == StringType()
    }
    for key in non_string_keys:
        raw_value = col(RAW_VALUES)[key]
        if (
            key in string_columns
            or changes_df.where(raw_value.isNotNull()).select(raw_value).sort(1).first()
        ):
            formatted_value = format_value(
                quoted_col(key), changes_df.schema[key].dataType
            )
            changes_df = changes_df.withColumn(
                key, coalesce(raw_value, formatted_value)
            )
    return changes_df


def get_widening_casts(
    target_schema: StructType, log_schema: StructType
) -> dict[str, Column]:
    """Return casts for target columns that the change log has widened to string or double."""
    old_types = {field.name: field.dataType for field in target_schema}
    casts = {}
    for field in log_schema:
        old_type = old_types.get(field.name, field.dataType)
        if old_type != field.dataType == StringType():
            casts[field.name] = format_value(quoted_col(field.name), old_type)
        elif old_type != field.dataType == DoubleType() and isinstance(
            old_type, NumericType
        ):
            casts[field.name] = quoted_col(field.name).cast("double")
    return casts


def apply_legacy_merge(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emulate a plain SQL ``MERGE`` of the latest I, U or D per key, including its known flaws.

    Intended for migrations that must first reproduce their legacy tables. An unmatched delete is
    inserted, a matched insert is ignored, a key change leaves the old row in place, a truncate only
    filters out changes up to its commit time, and ties are broken by transaction ID.
    """
    truncated_at = changes_df.where(is_truncate()).agg(F.max(COMMIT_TS)).scalar()
    eligible_df = filter_keyed_changes(changes_df, keys).where(
        (col(OP) != "B") & coalesce(col(COMMIT_TS) > truncated_at, lit(True))
    )
    row_struct = struct_of(target_df.columns)
    latest_df = last_per_key(eligible_df, keys, LEGACY_ORDER).select(
        *map(quoted, keys), OP, row_struct.alias("__cf_new")
    )
    return (
        target_df.select(*map(quoted, keys), row_struct.alias("__cf_old"))
        .join(latest_df, list(keys), "full")
        .where(f"__cf_old IS NULL OR NOT {OP} <=> 'D'")
        .selectExpr(
            f"if(__cf_old IS NULL OR {OP} <=> 'U', __cf_new, __cf_old) AS merged"
        )
        .select("merged.*")
    )


def diff_rows(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two tables on the columns of ``expected_df`` and return one row per mismatched key.

    ``issue`` is 'missing' (only in ``expected_df``), 'extra' (only in ``actual_df``) or
    'different', in which case ``differing_columns`` lists the mismatched columns.
    """
    row_struct = struct_of(expected_df.columns)
    joined_df = expected_df.select(
        *map(quoted, keys), row_struct.alias("__cf_expected")
    ).join(
        actual_df.select(*map(quoted, keys), row_struct.alias("__cf_actual")),
        list(keys),
        "full",
    )
    issue = expr(
        "CASE WHEN __cf_actual IS NULL THEN 'missing' WHEN __cf_expected IS NULL THEN 'extra' "
        "ELSE 'different' END"
    )
    diff_columns = differing_fields("__cf_expected", "__cf_actual", expected_df.columns)
    return joined_df.where("NOT __cf_expected <=> __cf_actual").select(
        *map(quoted, keys),
        issue.alias("issue"),
        when(issue == "different", diff_columns)
        .otherwise(empty_string_array())
        .alias("differing_columns"),
    )


def update_rows_by_key(
    target_df: DataFrame, keys_df: DataFrame, assignments: dict[str, object]
) -> DataFrame:
    """Apply ``assignments`` to rows that match ``keys_df``, ignoring duplicate and unmatched keys."""
    distinct_keys_df = keys_df.distinct().withColumn("__cf_listed", lit(True))
    updated_columns = {
        name: when(col("__cf_listed"), value).otherwise(col(quoted(name)))
        for name, value in assignments.items()
    }
    updated_df = target_df.join(distinct_keys_df, keys_df.columns, "left").withColumns(
        updated_columns
    )
    return updated_df.selectExpr(*map(quoted, target_df.columns))
