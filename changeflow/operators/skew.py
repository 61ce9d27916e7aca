"""Window operations and joins that stay parallel under key skew.

A key is *hot* if its row count exceeds both the average shuffle partition size and
``spark.changeflow.minHotRows``. Hot keys are detected from a bounded sample. Sampling only affects
how work is distributed, never the result.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, DateType, TimestampType

from changeflow.functions.columns import (
    all_of,
    quoted_col,
    quoted,
    row_index_in_partition,
    struct_of,
)
from changeflow.runtime import materialize

MIN_HOT_ROWS_SETTING = "spark.changeflow.minHotRows"
DEFAULT_MIN_HOT_ROWS = 50_000
SAMPLES_PER_PARTITION = 128
MAX_SAMPLES = 100_000

_SLICE = "__cf_slice"
_CARRY = "__cf_carry"
_SALT = "__cf_salt"


def min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def sort_key(df: DataFrame, order: Sequence[str]) -> Column:
    """Encode ``order`` as a struct of numbers and strings that sorts the same in Python and Spark."""
    numeric_converters = {TimestampType(): "unix_micros", DateType(): "unix_date"}
    fields = (
        f"{numeric_converters.get(df.schema[name].dataType, '')}({quoted(name)}) AS {quoted(name)}"
        for name in order
    )
    return expr(f"struct({', '.join(fields)})")


class SortedValues:
    """A small sorted array of structs, embedded in the query plan for per-row binary search."""

    def __init__(self, values: Sequence[Row], data_type: DataType):
        values_json = json.dumps(
            [value.asDict(recursive=True) for value in sorted(values)]
        )
        self._array = from_json(lit(values_json), ArrayType(data_type))
        self._steps = [1 << power for power in range(len(values).bit_length(), -1, -1)]

    def rank(self, value: Column) -> Column:
        """Count the entries less than or equal to ``value`` using binary search."""
        return aggregate(
            lit(self._steps),
            lit(0),
            lambda rank, step: when(
                try_element_at(self._array, rank + step) <= value, rank + step
            ).otherwise(rank),
        )

    def first_above(self, value: Column) -> Column:
        return get(self._array, self.rank(value))


@dataclass(frozen=True)
class OrderedScan:
    """Skew-aware window operations over each key's ordered rows.

    A regular window sorts all rows of a key in one task. This class splits a hot key into slices of
    consecutive rows. Each slice is scanned independently, and values are carried between slices
    through a small table of per-slice aggregates. Without hot keys, it uses a regular window.
    Chained steps share one shuffle.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedScan":
        """Create a scan. The ``order`` columns must be non-null and have few ties within a key.

        Pass ``like`` to sample a cheaper DataFrame with a similar distribution instead of ``df``.
        Sliced rows are materialized so each per-slice aggregate reads only the columns it needs.
        """
        position = struct(
            _key_hash(keys).alias("key"), sort_key(df, order).alias("order")
        )
        boundaries = _sample_slice_boundaries(df if like is None else like, position)
        if boundaries:
            sorted_boundaries = SortedValues(
                boundaries, df.select(position).schema[0].dataType
            )
            slice_id = when(
                _is_hot_key(keys, boundaries), sorted_boundaries.rank(position) + 1
            ).otherwise(0)
            df = materialize(df.withColumn(_SLICE, slice_id), "slices")
        return cls(df, tuple(keys), tuple(order), bool(boundaries))

    def previous(
        self, name: str, value: Column, within: Sequence[str] = ()
    ) -> "OrderedScan":
        """Add the last non-null value from preceding rows with the same ``within`` values."""
        return self._nearest(name, value, within, asc, max_by)

    def following(
        self, name: str, value: Column, within: Sequence[str] = ()
    ) -> "OrderedScan":
        """Add the first non-null value from following rows with the same ``within`` values."""
        return self._nearest(name, value, within, desc, min_by)

    def running_total(self, name: str, amount: Column) -> "OrderedScan":
        """Add the cumulative sum of a non-null ``amount``, including the current row and its ties."""
        slice_running_total = F.sum(amount).over(self._inside_slice(self.keys, asc))
        df = self.rows.withColumn(name, slice_running_total)
        if self.is_sliced:
            with_carry_df = self._with_carry(
                df, self.keys, F.sum(amount), F.sum(_CARRY), asc
            )
            df = with_carry_df.withColumn(name, col(name) + zeroifnull(_CARRY)).drop(
                _CARRY
            )
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> "OrderedScan":
        """Filter the scan to rows that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        return self.rows.drop(_SLICE) if self.is_sliced else self.rows

    def _nearest(
        self,
        name: str,
        value: Column,
        within: Sequence[str],
        direction: Callable[[str], Column],
        agg_func: Callable[[Column, Column], Column],
    ) -> "OrderedScan":
        group_keys = (*self.keys, *within)
        preceding_window = self._inside_slice(group_keys, direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self.rows.withColumn(
            name, last(value, ignorenulls=True).over(preceding_window)
        )
        if self.is_sliced:
            boundary_value = agg_func(
                value, when(value.isNotNull(), struct_of(self.order))
            )
            nearest_carry = last(_CARRY, ignorenulls=True)
            with_carry_df = self._with_carry(
                df, group_keys, boundary_value, nearest_carry, direction
            )
            df = with_carry_df.withColumn(name, coalesce(name, _CARRY)).drop(_CARRY)
        return replace(self, rows=df)

    def _inside_slice(
        self, group_keys: Sequence[str], direction: Callable[[str], Column]
    ) -> WindowSpec:
        partition_keys = [*group_keys, _SLICE] if self.is_sliced else group_keys
        return Window.partitionBy(*map(quoted, partition_keys)).orderBy(
            *(direction(quoted(name)) for name in self.order)
        )

    def _with_carry(
        self,
        scanned_df: DataFrame,
        group_keys: Sequence[str],
        slice_agg: Column,
        cross_slice_agg: Column,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Add ``_CARRY`` to each row: the aggregate of all preceding slices in the scan direction."""
        aliases = {
            f"__cf_of_{i}": quoted_col(name)
            for i, name in enumerate([*group_keys, _SLICE])
        }
        *group_aliases, slice_alias = aliases
        preceding_window = (
            Window.partitionBy(*group_aliases)
            .orderBy(direction(slice_alias))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self.rows.where(col(_SLICE) > 0)
            .groupBy(*(value.alias(alias) for alias, value in aliases.items()))
            .agg(slice_agg.alias(_CARRY))
            .withColumn(_CARRY, cross_slice_agg.over(preceding_window))
        )
        join_condition = all_of(
            value.eqNullSafe(col(alias)) for alias, value in aliases.items()
        )
        return scanned_df.join(
            materialize(carry_df, "carries"), join_condition, "left"
        ).drop(*aliases)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key, salting the fact table's hot keys.

    ``how`` must not keep unmatched lookup rows. The salt is a hash of the ``spread_by`` columns,
    which should vary within a join key. If given, ``like`` is sampled instead of ``fact_df``.
    """
    boundaries = _sample_slice_boundaries(
        fact_df if like is None else like, struct(_key_hash(on).alias("key"))
    )
    if not boundaries:
        return fact_df.join(lookup_df, list(on), how)
    boundary_counts = Counter(boundary.key for boundary in boundaries)
    map_entries = ", ".join(
        f"{key}L, {count + 1}" for key, count in boundary_counts.items()
    )
    num_salts = when(
        _is_hot_key(on, boundaries), expr(f"map({map_entries})")[_key_hash(on)]
    ).otherwise(1)
    salted_df = fact_df.withColumn(
        _SALT, pmod(F.hash(*map(quoted, spread_by)), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Prepend a 1-based global row number column without moving all rows to a single partition.

    Rows are range-partitioned, numbered within each partition, then offset by the row counts of
    preceding partitions. Ties are broken by input partition ID, so even identical rows spread out.
    """
    sorted_df = df.withColumn(_SALT, spark_partition_id()).orderBy(
        *map(quoted, order), _SALT
    )
    index_columns = {
        "__cf_range": spark_partition_id(),
        "__cf_place": row_index_in_partition(),
    }
    indexed_df = materialize(sorted_df.withColumns(index_columns), "ranges")
    preceding_window = Window.orderBy("__cf_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The unpartitioned window only processes one row per shuffle partition.
    offsets_df = indexed_df.groupBy("__cf_range").agg(
        zeroifnull(F.sum(F.count("*")).over(preceding_window)).alias("__cf_offset")
    )
    return indexed_df.join(broadcast(offsets_df), "__cf_range").selectExpr(
        f"__cf_offset + __cf_place + 1 AS {quoted(name)}", *map(quoted, df.columns)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *map(quoted, keys))


def _is_hot_key(keys: Sequence[str], boundaries: Sequence[Row]) -> Column:
    return _key_hash(keys).isin({boundary.key for boundary in boundaries})


def _sample_slice_boundaries(df: DataFrame, position: Column) -> list[Row]:
    """Sample ``position`` values that split each hot key into slices of about a quarter partition.

    ``position`` is a struct whose first field is the key hash. At most ``MAX_SAMPLES`` rows are
    collected to the driver.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, SAMPLES_PER_PARTITION / min_hot_rows(spark))
    num_buckets = min(MAX_SAMPLES, SAMPLES_PER_PARTITION * num_partitions)
    samples = (
        df.select(position.alias("place"))
        .sample(fraction, seed=1)
        .selectExpr(
            "place",
            f"floor(rand(-7919) * {num_buckets}) AS slot",
            "rand(104729) AS draw",
        )
        .groupBy("slot")
        .agg(expr("min_by(place, draw) AS place"), expr("count(*) AS seen"))
        .collect()
    )
    if not samples:
        return []
    estimated_rows = sum(sample.seen for sample in samples) / fraction
    hot_key_threshold = len(samples) * max(
        min_hot_rows(spark) / estimated_rows, 1 / num_partitions
    )
    step = max(1, int(hot_key_threshold / 4))

    positions_by_key = defaultdict(list)
    for sample in samples:
        positions_by_key[sample.place.key].append(sample.place)
    return [
        boundary
        for positions in positions_by_key.values()
        if len(positions) > hot_key_threshold
        for boundary in sorted(positions)[step::step]
    ]
