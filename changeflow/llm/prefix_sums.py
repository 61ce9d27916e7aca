"""Skew-resistant prefix sums that avoid sending all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per key, ordered by ``bucket`` and then ``order``.

    One window runs within each bucket and another over the bucket totals. With about ``sqrt(n)``
    buckets for a key with ``n`` rows, no window partition exceeds about ``sqrt(n)`` rows. The input
    is scanned twice.
    """
    frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(*frame)
    )
    key_window = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*frame)
    bucket_offsets = df.groupBy(*keys, bucket).agg(
        F.sum(F.sum(value)).over(key_window).alias("carried")
    )
    return (
        df.withColumn(output_col, F.sum(value).over(bucket_window))
        .join(bucket_offsets, [*keys, bucket])
        .withColumn(output_col, zeroifnull(output_col) + zeroifnull("carried"))
        .drop("carried")
    )
