"""UTC calendar arithmetic and timestamp formatting."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    minute,
    pmod,
    regexp_extract,
    replace,
    rpad,
    second,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from changeflow.model import EPOCH, MICROSECOND

# Microseconds from the Unix epoch (1970-01-01) to the PostgreSQL epoch (2000-01-01).
POSTGRES_EPOCH_MICROS = 946_684_800_000_000
# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY))


def date_from_days(days: Column) -> Column:
    """Convert days since 1970-01-01 to a date, or null outside years 1 to 9999."""
    return when(
        days.between(FIRST_DAY, LAST_DAY), date_from_unix_date(days.try_cast("int"))
    )


def postgres_timestamp(micros: Column) -> Column:
    """Convert microseconds since 2000-01-01 to a timestamp, or null outside years 1 to 9999."""
    min_micros = FIRST_DAY * MICROS_PER_DAY - POSTGRES_EPOCH_MICROS
    max_micros = (LAST_DAY + 1) * MICROS_PER_DAY - POSTGRES_EPOCH_MICROS - 1
    return timestamp_micros(
        when(micros.between(min_micros, max_micros), micros) + POSTGRES_EPOCH_MICROS
    )


def periods_to_reach(ts: Column, start: datetime, period: timedelta) -> Column:
    """Return the smallest integer n such that ``start + n * period >= ts``."""
    period_micros = lit(period // MICROSECOND)
    elapsed = unix_micros(ts) - (start - EPOCH) // MICROSECOND
    return call_function("div", elapsed + pmod(-elapsed, period_micros), period_micros)


def seconds_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def to_local_timestamp(ts: Column, offset: timedelta = timedelta(0)) -> Column:
    """Convert a timestamp to local time (TIMESTAMP_NTZ) at a fixed UTC offset."""
    micros = unix_micros(ts) + offset // MICROSECOND
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def ntz_epoch_seconds(local_ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch seconds, rounding down."""
    midnight = unix_date(local_ts.cast("date")).cast("bigint") * SECONDS_PER_DAY
    return midnight + hour(local_ts) * 3600 + minute(local_ts) * 60 + second(local_ts)


def format_timestamp_seconds(local_ts: Column) -> Column:
    """Format a TIMESTAMP_NTZ like ``2024-01-29 07:00:00``, truncating fractional seconds.

    ``date_format`` would apply the session time zone and shift times that fall in a DST gap.
    """
    return substring_index(local_ts.cast("string"), ".", 1)


def iso_text(local_ts: Column) -> Column:
    """Format a TIMESTAMP_NTZ like ``2024-01-29T07:00:00.250000``."""
    fraction = rpad(regexp_extract(local_ts.cast("string"), r"\.(\d+)", 1), 6, "0")
    return concat(
        _with_iso_separator(format_timestamp_seconds(local_ts)), lit("."), fraction
    )


def format_utc_timestamp(ts: Column) -> Column:
    """Format a timestamp like ``2024-01-29T07:00:00.25+00:00``, without padding the fraction."""
    return concat(
        _with_iso_separator(to_local_timestamp(ts).cast("string")), lit("+00:00")
    )


def _with_iso_separator(text: Column) -> Column:
    return replace(text, lit(" "), lit("T"))
