"""Validate, parse and serialize JSON change lines.

A line is one JSON object with the nine envelope fields, ``__tb`` and the payload fields. ``__tb``
holds the table name (``fqn``) and its ``columns``, so every line is self-describing and types are
never inferred from values.

Validation skips the payload. Payload fields are parsed in a second pass, only for the jobs and
lines that need them.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    from_json,
    get_json_object,
    inline,
    inline_outer,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from changeflow.functions import pg_types, times
from changeflow.functions.columns import quoted_col, names_where, all_not_null
from changeflow.functions.json_values import (
    variant_to_text,
    parse_json_strict,
    parse_field,
)
from changeflow.functions.naming import (
    log_table_name,
    main_table_name,
    storage_names,
    table_of_file,
)
from changeflow.functions.numeric_form import field_to_numeric_form
from changeflow.model import (
    RAW_VALUES,
    COMMIT_TS,
    ENVELOPE_SCHEMA,
    OP,
    OPS,
    SEND_TS,
    UNCHANGED,
    payload_columns,
)

TABLE_FIELD = "__tb"
# Optional column on parsed lines. It is true only when no column has a JSON type and every
# payload field is a string, an integer, a boolean or null.
IS_PLAIN = "is_plain"
_TABLE_DDL = "struct<fqn {0}, columns array<struct<name {0}, dtype {0}>>, unchanged array<string>>"
_ENVELOPE_DDL = ", ".join(
    f"{field.name}: {'bigint' if field.dataType == LongType() else 'string'}"
    for field in ENVELOPE_SCHEMA
)
_HEADER_DDL = f"struct<{_ENVELOPE_DDL}, {TABLE_FIELD}: {_TABLE_DDL.format('string')}>"
# Matches a newline followed by the start of a non-string JSON value.
_NON_STRING_PATTERN = r"\n([-\d\[{]|true|false)"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line``, adding its envelope, ``table_fqn``, and column ``names`` and ``dtypes``.

    ``unchanged`` lists any columns whose values the line omitted. ``problem`` holds the rejection
    reason and is null for valid lines.
    """
    header = col("header")
    for name in (SEND_TS, COMMIT_TS):
        timestamp = pg_types.parse_text(col("header")[name], TimestampType())
        header = header.withField(name, timestamp)
    return (
        lines_df.withColumn("header", parse_json_strict(col("line"), _HEADER_DDL))
        # The generator blocks predicate pushdown, which would make later filters reparse the JSON.
        .select("*", inline_outer(array(header)))
        .selectExpr(
            *lines_df.columns,
            *ENVELOPE_SCHEMA.names,
            f"{TABLE_FIELD}.fqn AS table_fqn",
            f"{TABLE_FIELD}.columns.name AS names",
            f"{TABLE_FIELD}.columns.dtype AS dtypes",
            f"{TABLE_FIELD}.unchanged",
        )
        .withColumn("problem", _rejection_reason())
    )


def parse_valid_lines(lines_df: DataFrame, table_fqn: str | None = None) -> DataFrame:
    """Parse lines and return the valid ones, optionally filtered to one table."""
    if table_fqn is None:
        return parse_lines(lines_df).where("problem IS NULL").drop("problem")
    # The table name can only appear literally or with escapes, so skip parsing all other lines.
    candidates_df = lines_df.where(
        col("line").contains(table_fqn) | col("line").contains("\\")
    )
    return parse_valid_lines(candidates_df).where(col("table_fqn") == table_fqn)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their file name and ``problem``, rebalanced into few partitions."""
    rejected_df = parsed_df.where("problem IS NOT NULL").select(
        "file_name", "line", "problem"
    )
    return rejected_df.hint("rebalance")


def to_typed_changes(
    parsed_df: DataFrame, dtypes: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert valid lines to a change log, casting each column in ``dtypes`` to its storage type.

    A value is null if the column is missing from its line's schema or the cast fails. Output
    columns use their ``storage_names``.
    """
    stored_names = storage_names(dtypes).values()
    payload = (col(f"value_{i}").alias(name) for i, name in enumerate(stored_names))
    return _with_typed_values(parsed_df, dtypes).select(
        *keep, *ENVELOPE_SCHEMA.names, *payload
    )


def to_landed_changes(
    parsed_df: DataFrame,
    dtypes: Mapping[str, str],
    keys: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert lines like ``to_typed_changes``, also preserving ``UNCHANGED`` and ``RAW_VALUES``.

    ``RAW_VALUES`` holds the text of values that fail to cast and ``keys`` that do not round-trip.
    """
    stored_names = storage_names(dtypes)
    lossy_flags = {}
    for i, (name, data_type) in enumerate(
        zip(dtypes, map(pg_types.stored_type, dtypes.values()))
    ):
        if data_type != StringType():
            lossy_flags[i] = expr(f"text_{i} IS NOT NULL AND value_{i} IS NULL")
            if name in keys:
                lossy_flags[i] |= col(f"text_{i}") != format_value(
                    col(f"value_{i}"), data_type
                )
    raw_values = lit(None).cast("map<string, string>")
    if lossy_flags:
        column_names = lit(
            [name for i, name in enumerate(stored_names.values()) if i in lossy_flags]
        )
        raw_texts = array(
            *(when(is_lossy, col(f"text_{i}")) for i, is_lossy in lossy_flags.items())
        )
        raw_map = map_filter(
            map_from_arrays(column_names, raw_texts), lambda _, text: text.isNotNull()
        )
        raw_values = when(array_contains(array(*lossy_flags.values()), True), raw_map)

    name_map = from_json(lit(json.dumps(stored_names)), "map<string, string>")
    return _with_typed_values(parsed_df, dtypes).select(
        *keep,
        *ENVELOPE_SCHEMA.names,
        *(
            col(f"value_{i}").alias(name)
            for i, name in enumerate(stored_names.values())
        ),
        raw_values.alias(RAW_VALUES),
        array_compact(transform("unchanged", lambda name: name_map[name])).alias(
            UNCHANGED
        ),
    )


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a typed value as it usually appears in a change line, without JSON quotes."""
    if data_type == BooleanType():
        return value.cast("string")
    return pg_types.format_text(value, data_type)


def raw_key(landed_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an array of each landed row's key values as they appeared in the source line."""
    formatted_keys = {
        key: format_value(quoted_col(key), landed_df.schema[key].dataType)
        for key in keys
    }
    return array(
        *(coalesce(col(RAW_VALUES)[key], text) for key, text in formatted_keys.items())
    )


def filled_columns(
    stored_names: Mapping[str, str], *, include_raw: bool = False
) -> Column:
    """Return the source names of the non-null columns, given their ``storage_names`` mapping.

    With ``include_raw``, columns with a value in ``RAW_VALUES`` also count as populated.
    """
    populated = {
        name: quoted_col(stored_names[name]).isNotNull()
        for name in sorted(stored_names)
    }
    if include_raw:
        populated = {
            c: flag | col(RAW_VALUES)[stored_names[c]].isNotNull()
            for c, flag in populated.items()
        }
    return names_where(populated)


def with_fields(parsed_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a ``fields`` struct holding the given payload fields as variants ``_0``, ``_1``, etc.

    Positional names avoid collisions between names that differ only in case.
    """
    return parsed_df.withColumn("fields", _numbered_fields(names, VariantType()))


def payload_fields(schema: StructType | MapType | str) -> Column:
    """Parse the fields of a valid ``line`` with the given schema."""
    # No column can have this name, so none is mistaken for the corrupt record column.
    return from_json("line", schema, {"columnNameOfCorruptRecord": "\0"})


def summarize_published_lines(lines_df: DataFrame) -> DataFrame:
    """Extract each line's table, envelope and ``filled_columns`` in a single parse.

    Lines must come from ``assemble_lines``: those need no validation and list their payload fields
    last, in schema order.
    """
    fields = col("fields")
    envelope = (
        pg_types.parse_text(fields[f.name], f.dataType).alias(f.name)
        for f in ENVELOPE_SCHEMA
    )
    table_prefix_sql = (
        f"""concat(substring_index(fields.{TABLE_FIELD}, ',"columns":', 1), '}}')"""
    )
    populated_names = map_keys(map_filter(fields, lambda _, value: value.isNotNull()))
    return lines_df.select(
        payload_fields("map<string, string>").alias("fields")
    ).select(
        get_json_object(expr(table_prefix_sql), "$.fqn").alias("table_fqn"),
        *envelope,
        F.slice(populated_names, len(ENVELOPE_SCHEMA) + 2, size(fields)).alias(
            "filled_columns"
        ),
    )


def assemble_lines(changes_df: DataFrame) -> DataFrame:
    """Serialize changes to JSON lines for ``publish_lines``.

    Each change needs its envelope, a ``table_fqn`` and two JSON objects, ``table_json`` and
    ``payload_json``. The payload is omitted for truncates.
    """
    envelope = (
        fragment
        for field in ENVELOPE_SCHEMA
        for fragment in _format_envelope_field(field)
    )
    payload_sql = (
        f"if({OP} = 'T' OR payload_json = '{{}}', '}}', overlay(payload_json, ',', 1))"
    )
    table_field = (lit(f'"{TABLE_FIELD}":'), "table_json")
    line = concat(lit("{"), *envelope, *table_field, expr(payload_sql))
    return changes_df.select("table_fqn", COMMIT_TS, SEND_TS, line.alias("line"))


def serialize_change_log(
    log_df: DataFrame, table_fqn: str, keys: Sequence[str]
) -> DataFrame:
    """Serialize a typed change log to JSON lines.

    Nulls are written explicitly. Decimals and times are written as strings to preserve precision.
    """
    fields = [log_df.schema[name] for name in payload_columns(log_df)]
    column_metadata = [
        {
            "pk": int(f.name in keys),
            "name": f.name,
            "dtype": pg_types.to_source_dtype(f.dataType),
        }
        for f in fields
    ]
    values = (
        (
            quoted_col(f.name)
            if isinstance(
                f.dataType, IntegralType | FloatType | DoubleType | BooleanType
            )
            else pg_types.format_text(quoted_col(f.name), f.dataType).alias(f.name)
        )
        for f in fields
    )
    table_json = json.dumps(
        {"fqn": table_fqn, "columns": column_metadata}, separators=(",", ":")
    )
    changes_df = log_df.select(
        *ENVELOPE_SCHEMA.names,
        lit(table_fqn).alias("table_fqn"),
        lit(table_json).alias("table_json"),
        to_json(struct(*values), {"ignoreNullFields": "false"}).alias("payload_json"),
    )
    return assemble_lines(changes_df)


def route_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's line count and the source, main and log tables derived from its name."""
    table_fqn = table_of_file(col("file_name"))
    routing_columns = {
        "is_routable": table_fqn.isNotNull(),
        "table_fqn": table_fqn,
        "main_table": main_table_name(table_fqn),
        "log_table": log_table_name(table_fqn),
    }
    return (
        lines_df.groupBy("file_name")
        .agg(count("*").alias("line_count"))
        .withColumns(routing_columns)
    )


def normalize_timestamps(parsed_df: DataFrame) -> DataFrame:
    """Normalize non-null timestamps to ``iso_text`` plus ``epoch_micros`` (zoned) or ``wall_text``."""
    text = col("text")
    is_zoned = col("dtype") == pg_types.TIMESTAMP_TZ_DTYPE
    timestamp_tz, timestamp_ntz = (
        when(
            col("dtype") == dtype,
            pg_types.parse_text(text, pg_types.stored_type(dtype)),
        )
        for dtype in (pg_types.TIMESTAMP_TZ_DTYPE, pg_types.TIMESTAMP_NTZ_DTYPE)
    )
    formatted = times.iso_text(
        coalesce(times.to_local_timestamp(col("instant")), "wall")
    )
    normalized_columns = {
        "is_zoned": is_zoned,
        "epoch_micros": unix_micros("instant"),
        "iso_text": concat(formatted, when(is_zoned, "+00:00").otherwise("")),
        "wall_text": times.format_timestamp_seconds(col("wall")),
    }
    return (
        _explode_schema_fields(
            parsed_df, pg_types.TIMESTAMP_TZ_DTYPE, pg_types.TIMESTAMP_NTZ_DTYPE
        )
        .where(text.isNotNull())
        .withColumns({"instant": timestamp_tz, "wall": timestamp_ntz})
        .withColumns(normalized_columns)
    )


def normalize_json_fields(parsed_df: DataFrame) -> DataFrame:
    """Return each json or jsonb field present in a line as canonical ``json_text``."""
    json_fields_df = _explode_schema_fields(parsed_df, *pg_types.JSON_DTYPES).where(
        "is_present"
    )
    return json_fields_df.withColumnRenamed("text", "json_text")


def extract_numeric_fields(parsed_df: DataFrame) -> DataFrame:
    """Explode inserts and updates into one row per column, with a ``numeric_value`` for averaging."""
    fields_df = _explode_schema_fields(parsed_df.where(col(OP).isin("I", "U")))
    return fields_df.withColumn(
        "numeric_value", field_to_numeric_form(col("text"), col("dtype"))
    )


def _format_envelope_field(field: StructField) -> list[Column]:
    value = col(field.name).cast("string")
    if field.dataType == LongType():
        return [lit(f'"{field.name}":'), value, lit(",")]
    if field.dataType == TimestampType():
        value = times.format_utc_timestamp(col(field.name))
    return [lit(f'"{field.name}":"'), value, lit('",')]


def _rejection_reason() -> Column:
    """Return why a line is invalid, or null. Only lines that fail a cheap check are reparsed."""
    is_object = parse_json_strict(col("line"), "map<string, string>").isNotNull()
    header_error = when(is_object, "missing or unfit envelope or schema field")
    has_invalid_columns = expr(
        "size(array_except(names, array(NULL))) < size(names) "
        "OR exists(dtypes, dtype -> dtype IS NULL)"
    )
    # Spark coerces any JSON value into a string field, so the original types need checking.
    may_have_non_strings = expr(r"concat_ws('\n', '', table_fqn, names, dtypes)").rlike(
        _NON_STRING_PATTERN
    )
    all_strings = expr(f"""forall(
            array(from_json(line, '{TABLE_FIELD} {_TABLE_DDL.format("variant")}').{TABLE_FIELD}),
            t -> forall(
                array(t.fqn) || t.columns.name || t.columns.dtype,
                name -> schema_of_variant(name) = 'STRING'))""")
    has_envelope = all_not_null(ENVELOPE_SCHEMA.names) & col(OP).isin(*OPS)
    return (
        when(~has_envelope, header_error.otherwise("not one complete JSON object"))
        .when(expr("table_fqn IS NULL OR names IS NULL"), "no table or schema")
        .when(has_invalid_columns, "unnamed, untyped or repeated column")
        .when(may_have_non_strings & ~all_strings, "a name or type is not a string")
    )


def _numbered_fields(names: Sequence[str], data_type: DataType) -> Column:
    named_schema = StructType([StructField(name, data_type) for name in names])
    positional_schema = StructType(
        [StructField(f"_{i}", data_type) for i in range(len(names))]
    )
    return payload_fields(named_schema).cast(positional_schema)


def _with_typed_values(parsed_df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add ``text_<i>`` and the typed ``value_<i>`` for each column in ``dtypes``.

    ``IS_PLAIN`` lines are parsed as strings, which gives the same text much faster than variants.
    """
    is_plain = expr(
        f"{IS_PLAIN} <=> true" if IS_PLAIN in parsed_df.columns else "false"
    )
    payload_structs = {
        "strings": when(is_plain, _numbered_fields(list(dtypes), StringType())),
        "fields": when(~is_plain, _numbered_fields(list(dtypes), VariantType())),
    }
    text_columns, value_columns = {}, {}
    for i, (name, dtype) in enumerate(dtypes.items()):
        field = col(f"fields._{i}")
        stored_type = pg_types.stored_type(dtype)
        position = array_position("names", name).cast("int")
        text = field.try_cast("string")
        if stored_type == StringType():
            text = variant_to_text(field, element_at("dtypes", position))
        text_columns[f"text_{i}"] = when(position > 0, coalesce(f"strings._{i}", text))
        value_columns[f"value_{i}"] = parse_field(col(f"text_{i}"), stored_type)
    return (
        parsed_df.withColumns(payload_structs)
        .withColumns(text_columns)
        .withColumns(value_columns)
    )


def _explode_schema_fields(parsed_df: DataFrame, *dtypes: str) -> DataFrame:
    """Explode each line into one row per schema column, optionally filtered to ``dtypes``.

    Adds ``column_name``, ``dtype``, ``text`` (from ``variant_to_text``) and ``is_present``.
    """

    def build_field_struct(entry: Column) -> Column:
        name, dtype = entry["names"], entry["dtypes"]
        return struct(
            name.alias("column_name"),
            dtype.alias("dtype"),
            variant_to_text(col("fields")[name], dtype).alias("text"),
            map_contains_key("fields", name).alias("is_present"),
        )

    columns = arrays_zip("names", "dtypes")
    if dtypes:
        parsed_df = parsed_df.where(arrays_overlap("dtypes", lit(list(dtypes))))
        columns = F.filter(columns, lambda entry: entry["dtypes"].isin(*dtypes))
    fields_df = parsed_df.withColumn("fields", payload_fields("map<string, variant>"))
    return fields_df.select("*", inline(transform(columns, build_field_struct)))
