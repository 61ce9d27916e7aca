"""Per-file min/max key statistics, used for data skipping in key lookups."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from changeflow.functions.columns import all_not_null
from changeflow.operators.skew import SortedValues, sort_key

_RANGED_TYPES = IntegralType | StringType | DateType | TimestampType


class KeyRange(NamedTuple):
    """Lower and upper bounds on the leading key columns that ``sort_key`` supports."""

    low: list
    high: list


def compute_key_ranges(
    df: DataFrame, file_col: Column, key_cols: Sequence[str]
) -> dict[str, KeyRange | None]:
    """Return each source file's key range, or None where it cannot be determined."""
    key = _leading_key(df, key_cols)
    bounds = df.groupBy(file_col).agg(F.min(key), F.max(key)).collect()
    return {
        name: KeyRange(list(low), list(high)) if low else None
        for name, low, high in bounds
    }


def prune_parts_by_key_range(
    parts: Mapping[str, KeyRange | None], keys_df: DataFrame, key_cols: Sequence[str]
) -> list[str]:
    """Return the parts that may contain any of the keys. Collects at most one rank per bound."""
    bounds = sorted(
        {
            tuple(bound)
            for key_range in parts.values()
            if key_range
            for bound in key_range
        }
    )
    if len(bounds) <= 2:
        return list(parts)
    sort_keys_df = keys_df.select(_leading_key(keys_df, key_cols).alias("key"))
    key_type = sort_keys_df.schema["key"].dataType
    sorted_bounds = SortedValues(
        [Row(*key_type.names)(*bound) for bound in bounds], key_type
    )
    ranks_df = sort_keys_df.select(sorted_bounds.rank(col("key"))).distinct()
    ranks = sorted(rank for (rank,) in ranks_df.collect())

    def may_contain_key(key_range: KeyRange) -> bool:
        low_rank, high_rank = (
            bisect_right(bounds, tuple(bound)) for bound in key_range
        )
        return bisect_left(ranks, low_rank) < bisect_right(ranks, high_rank)

    return [
        part
        for part, key_range in parts.items()
        if key_range is None or may_contain_key(key_range)
    ]


def _leading_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    prefix_cols = list(
        takewhile(
            lambda key: isinstance(df.schema[key].dataType, _RANGED_TYPES), key_cols
        )
    )
    return (
        when(all_not_null(prefix_cols), sort_key(df, prefix_cols))
        if prefix_cols
        else lit(None)
    )
