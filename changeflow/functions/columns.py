"""Helpers for working with columns whose names come from source databases."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    get,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def struct_of(names: Iterable[str]) -> Column:
    """Pack the named columns into a struct, which allows null-safe, field-by-field comparison."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition (the low 33 bits of its monotonic ID)."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, making Spark evaluate ``value`` once instead of per reference."""
    return get(transform(array(value), func), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def empty_string_array() -> Column:
    """Return an empty array of strings."""
    return expr("CAST(array() AS array<string>)")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    if not conditions:
        return empty_string_array()
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def differing_fields(left: str, right: str, names: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two struct columns (null-safe)."""
    return names_where(
        {
            name: expr(f"NOT {left}.{quoted(name)} <=> {right}.{quoted(name)}")
            for name in names
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to a schema; missing columns and failed casts become null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({quoted(field.name) if field.name in existing_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )
