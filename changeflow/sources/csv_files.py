"""Read and write gzipped CSV files in PostgreSQL's ``COPY`` dialect.

Nulls are unquoted empty fields and all other values are quoted, so no string is mistaken for null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    assert_true,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from changeflow.functions.columns import all_of, quoted_col, row_index_in_partition
from changeflow.functions.json_values import parse_json_strict
from changeflow.functions.pg_types import JSON_DTYPES, format_text, parse_text
from changeflow.model import UnknownTable
from changeflow.runtime import union_all
from changeflow.sources.files import Folder

DEFAULT_MAX_RECORDS = 1_000_000
# Spark reads a quoted empty field as null unless nullValue is overridden. PostgreSQL text cannot
# contain a NUL byte, and the Unicode noncharacter prevents collisions with other sources.
_NULL_SENTINEL = "\x00\uffff\x00null"
_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # Defaults to the NUL byte, which would then be dropped from fields containing a quote.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": _NULL_SENTINEL,
    "mode": "FAILFAST",
}


def export_csv(
    df: DataFrame,
    folder: str,
    max_records: int = DEFAULT_MAX_RECORDS,
    header: Sequence[str] | None = None,
    offset_hours: int = 0,
) -> str:
    """Write CSV files, each with a header, to a new numbered subdirectory and return its path.

    Spark's CSV writer would also quote nulls, so records are formatted here and written as text.
    """
    exports = Folder(df.sparkSession, folder)
    latest = max(exports.find("export-*"), default=None)
    path = f"{exports.path}/export-{int(latest.removeprefix('export-')) + 1 if latest else 1:06d}"

    header_line = _format_record([lit(name) for name in header or df.columns])
    record = _format_record(
        [format_text(quoted_col(f.name), f.dataType, offset_hours) for f in df.schema]
    )
    # The first task writes a file even with no rows; a null placeholder ensures it gets a header.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS record"
    )
    records_df = placeholder_df.union(df.select(record))
    is_first_in_file = row_index_in_partition() % max_records == 0
    lines_df = records_df.select(
        concat_ws("\n", when(is_first_in_file, header_line), "record")
    )
    lines_df.write.option("maxRecordsPerFile", max_records).text(
        path, "gzip", lineSep="\n"
    )
    return path


def get_latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed export."""
    exports = Folder(spark, folder)
    marker = max(exports.find("export-*/_SUCCESS"), default=None)
    if marker is None:
        raise UnknownTable(f"no finished export in {folder}")
    return f"{exports.path}/{marker.removesuffix('/_SUCCESS')}"


def read_csv(
    spark: SparkSession, path: str, schema: StructType, file_column: str | None = None
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position and skipping each file's header.

    Each file's line ending (LF or CRLF) is detected from its header. A record with the wrong number
    of fields or an invalid value fails the read, regardless of which columns are selected later.
    If set, ``file_column`` adds a column with each record's source file name.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    values = {field.name: _parse_field(field) for field in schema}
    is_valid = all_of(
        value.isNull() == quoted_col(name).isNull() for name, value in values.items()
    )
    error_message = concat(lit("unfit value in "), col("_metadata.file_name"))
    if file_column:
        values[file_column] = col("_metadata.file_name")
    return union_all(
        spark.read.csv(path, string_schema, lineSep=line_ending, **_READ_OPTIONS)
        .where(file_filter)
        .where(assert_true(is_valid, error_message).isNull())
        .select(*(value.alias(name) for name, value in values.items()))
        for line_ending, file_filter in _file_filters_by_line_ending(
            spark, path
        ).items()
    )


def _file_filters_by_line_ending(spark: SparkSession, path: str) -> dict[str, Column]:
    """Map line endings to file filters. Spark's auto-detection would alter quoted line breaks."""
    file_path = col("_metadata.file_path")
    lines_df = spark.read.text(path, lineSep="\n").withColumn(
        "place", monotonically_increasing_id()
    )
    headers_df = lines_df.groupBy(file_path).agg(
        expr(r"min_by(endswith(value, '\r'), place) AS crlf")
    )
    crlf_files = [name for name, _ in headers_df.where("crlf").collect()]
    return (
        {"\n": ~file_path.isin(crlf_files), "\r\n": file_path.isin(crlf_files)}
        if crlf_files
        else {"\n": lit(True)}
    )


def _parse_field(field: StructField) -> Column:
    """Parse a field, returning null if invalid. A JSON ``dtype`` also requires valid JSON."""
    value = parse_text(quoted_col(field.name), field.dataType)
    if field.metadata.get("dtype") not in JSON_DTYPES:
        return value
    json_strings = (
        array_compact(value) if isinstance(field.dataType, ArrayType) else array(value)
    )
    return when(
        forall(
            json_strings, lambda text: parse_json_strict(text, "variant").isNotNull()
        ),
        value,
    )


def _format_record(values: Sequence[Column]) -> Column:
    quote = lit('"')
    fields = (
        concat(quote, replace(value, quote, lit('""')), quote) for value in values
    )
    return array_join(array(*fields), ",", null_replacement="")
