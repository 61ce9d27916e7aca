"""Arbitrary-precision decimal summation without intermediate rounding.

Each number is split into groups of nine digits. A group's ``place`` gives it a weight of
``10 ** (9 * place)``. Groups are summed by place as decimals, and only the total is cast to double.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    least,
    length,
    lit,
    pmod,
    repeat,
    reverse,
    sequence,
    sort_array,
    split,
    split_part,
    struct,
    substring,
    transform,
    translate,
    when,
)

from changeflow.functions.columns import bind_once

_DIGITS_PER_GROUP = 9


def split_digit_groups(text: Column) -> Column:
    """Split a number like ``-1.25e3`` into structs of ``place`` and signed ``digits``.

    A zero group at place 0 is prepended, so every number has that place. Null input returns null.
    """

    def split_number(parts: Column) -> Column:
        mantissa = parts[0]
        # If the exponent overflows an int, the only possible finite double value is zero.
        exponent = coalesce(get(parts, 1), lit("0")).try_cast("int").cast("bigint")
        scale = exponent - length(split_part(mantissa, lit("."), lit(2)))
        padding = repeat(lit("0"), pmod(scale, _DIGITS_PER_GROUP).cast("int"))
        aligned = struct(
            reverse(concat(translate(mantissa, "+-.", ""), padding)).alias("backwards"),
            floor(scale / _DIGITS_PER_GROUP).alias("lowest"),
            when(mantissa.startswith("-"), -1).otherwise(1).alias("sign"),
        )
        return concat(
            array(_make_digit_group(lit(0), lit(0))), bind_once(aligned, build_groups)
        )

    def build_groups(number: Column) -> Column:
        def extract_group(i: Column) -> Column:
            digits = reverse(
                substring(
                    number.backwards, i * _DIGITS_PER_GROUP + 1, _DIGITS_PER_GROUP
                )
            ).cast("bigint")
            return _make_digit_group(number.lowest + i, number.sign * digits)

        last_index = floor((length(number.backwards) - 1) / _DIGITS_PER_GROUP).cast(
            "int"
        )
        return coalesce(transform(sequence(lit(0), last_index), extract_group), array())

    return when(text.isNotNull(), bind_once(split(text, "[eE]"), split_number))


def combine_digit_groups(group_sums: Column) -> Column:
    """Combine an array of summed digit groups, one per place, into a double.

    Groups are accumulated from the most significant place until the total exceeds double precision.
    """

    def add_group(acc: Column, group: Column) -> Column:
        shift = least((acc.place - group.place) * _DIGITS_PER_GROUP, lit(40)).cast(
            "int"
        )
        shifted = concat(acc.digits, repeat(lit("0"), shift)).try_cast("decimal(37,0)")
        combined = _make_digit_group(group.place, shifted + group.digits)
        return when(shifted.isNull(), acc).otherwise(combined)

    def to_double(total: Column) -> Column:
        return concat_ws("e", total.digits, total.place * _DIGITS_PER_GROUP).cast(
            "double"
        )

    zero = _make_digit_group(lit(0), lit(0))
    return aggregate(sort_array(group_sums, asc=False), zero, add_group, to_double)


def _make_digit_group(place: Column, digits: Column) -> Column:
    return struct(place, digits).cast("struct<place bigint, digits decimal(38,0)>")
