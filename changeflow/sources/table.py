"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE`` or safe overwrite, so each write goes to a new directory under
``data/`` and a version file then lists the parts that make up the table. Incomplete writes are
never listed, and older versions remain readable. A table supports one writer at a time.

In a table with key columns, a part is a file of at most ``spark.changeflow.fileRows`` rows, and an
update rewrites only the files that contain a changed key.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changeflow.functions.columns import conform_to_schema, quoted
from changeflow.model import DeliveryId, LoadRefused, UnknownTable
from changeflow.sources.files import TEMP_PREFIX, Folder, escape_glob
from changeflow.sources.key_ranges import (
    KeyRange,
    compute_key_ranges,
    prune_parts_by_key_range,
)
from changeflow.sources.versions import Layout, Version, VersionFiles

DAY_TYPES = (DateType(), TimestampType(), TimestampNTZType())
FILE_ROWS_SETTING = "spark.changeflow.fileRows"
DEFAULT_FILE_ROWS = 1_000_000
LOAD_ID_COLUMN = "__cf_load"


class Table:
    """A versioned Parquet table at a path.

    Write methods take an optional ``delivery`` ID for idempotency and are no-ops if it has already
    been committed. Extra keyword arguments are committed with the data as table properties.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.version_files = VersionFiles(self._folder)

    def current(self) -> Version | None:
        number = self.version_files.newest()
        return self.version_files.load(number) if number else None

    def existing(self) -> Version:
        """Return the current version, raising ``UnknownTable`` if there is none."""
        version = self.current()
        if version is None:
            raise UnknownTable(f"no table at {self.path}")
        return version

    def previous(self, version: Version) -> Version:
        """Return the preceding version, or an empty version if ``version`` is the first."""
        return self.version_files.load(version.number - 1)

    def versions(self) -> list[Version]:
        return [
            self.version_files.load(n + 1) for n in range(self.version_files.newest())
        ]

    def has(self, delivery: DeliveryId | None) -> bool:
        return (self.current() or Version()).has(delivery)

    def read(
        self,
        version: Version | None = None,
        *,
        parts: Iterable[str] | None = None,
        with_day: bool = False,
    ) -> DataFrame:
        """Read a version (the current one by default), or only ``parts`` using its schema."""
        version = version or self.existing()
        parts = list(version.parts if parts is None else parts)
        output_schema = StructType(list(version.schema))
        if with_day and version.layout.day_column:
            output_schema.add(version.layout.day_name, DateType())
        if not parts:
            return conform_to_schema(self.spark.range(0).limit(0), output_schema)
        return self._scan(version, parts).selectExpr(*map(quoted, output_schema.names))

    def read_days(self, start_date: date | None, end_date: date) -> DataFrame:
        """Read an inclusive date range with its day column, without listing other partitions."""
        version = self.existing()
        return self.read(
            version,
            parts=prune_parts_by_day(version, start_date, end_date),
            with_day=True,
        )

    def read_keys(
        self, keys_df: DataFrame, version: Version | None = None
    ) -> DataFrame:
        """Read the rows matching the given keys, skipping files whose key range excludes them."""
        version = version or self.existing()
        df = self.read(version, parts=_candidate_parts(version, keys_df))
        return df.join(keys_df, keys_df.columns, "left_semi").selectExpr(
            *map(quoted, df.columns)
        )

    def replace(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        delivery: DeliveryId | None = None,
        **properties,
    ) -> Version:
        """Replace the table's data and schema with those of ``rows``."""
        base = self.current() or Version()
        if base.has(delivery):
            return base
        reset_base = replace(base, schema=StructType(), layout=layout)
        return self._commit(reset_base, rows, list(base.parts), delivery, properties)

    def append(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        delivery: DeliveryId | None = None,
        **properties,
    ) -> Version:
        """Append rows without rewriting existing files. ``layout`` applies only to a new table.

        New columns are added to the end of the schema and read as null in existing rows.
        """
        base = self.current() or Version(layout=layout)
        return (
            base
            if base.has(delivery)
            else self._commit(base, rows, [], delivery, properties)
        )

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        delivery: DeliveryId | None = None,
        **properties,
    ) -> Version:
        """Rewrite only the parts that contain any of the given keys (copy-on-write).

        ``transform`` receives all rows in those parts and returns their replacements.
        """
        base = self.existing()
        if base.has(delivery):
            return base
        affected_parts = self._parts_holding(base, keys_df)
        keyed_layout = replace(
            base.layout, key_columns=base.layout.key_columns or keys_df.columns
        )
        rows = transform(self.read(base, parts=affected_parts))
        return self._commit(
            replace(base, layout=keyed_layout),
            rows,
            affected_parts,
            delivery,
            properties,
        )

    def consolidate(self) -> Version:
        """Compact each day partition that spans multiple writes, committing one version per day."""
        version = self.existing()
        parts_by_day = defaultdict(list)
        for part in version.parts:
            parts_by_day[get_partition_day(part, version.layout)].append(part)
        for parts in parts_by_day.values():
            if len({part.split("/")[0] for part in parts}) > 1:
                version = self._commit(
                    version, self.read(version, parts=parts), parts, None, {}
                )
        return version

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """List data and version files that the retained versions do not need, for a cleanup job.

        Files from in-progress writes are also listed, so call this only when no job is writing.
        """
        retained_versions = range(1, self.existing().number + 1)[
            -max(keep_versions, 1) :
        ]
        used = {
            f"data/{part}"
            for n in retained_versions
            for part in self.version_files.load(n).parts
        }
        ancestor_dirs = {
            str(folder) for part in used for folder in PurePosixPath(part).parents
        }
        unused, pending_dirs = self.version_files.unused(retained_versions), ["data"]
        unused += self._folder.find(f"{TEMP_PREFIX}*")
        while pending_dirs:
            for name in self._folder.find(
                f"{escape_glob(pending_dirs.pop())}/{{*=*,*.parquet}}"
            ):
                if name not in used:
                    (pending_dirs if name in ancestor_dirs else unused).append(name)
        return [f"{self.path}/{name}" for name in sorted(unused)]

    def write_parts(
        self, rows: DataFrame, layout: Layout
    ) -> dict[str, KeyRange | None]:
        """Write new parts and return their key ranges. Readers see them only after ``publish``."""
        load_id = new_load_id()
        staged_version = Version(0, rows.schema, layout)
        partition_cols = layout.folder_columns
        key_cols = layout.key_columns
        if layout.day_column:
            rows = rows.withColumn(layout.day_name, layout.day_of(rows))
        if key_cols:
            rows = rows.repartitionByRange(*map(quoted, [*partition_cols, *key_cols]))
        elif partition_cols:
            # Coalesce each small partition into one file and split large ones across tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if sort_cols := [*partition_cols, *(layout.cluster_columns or key_cols)]:
            rows = rows.sortWithinPartitions(*map(quoted, sort_cols))
        writer = rows.write.option(
            "maxRecordsPerFile", max_rows_per_file(self.spark, layout)
        )
        writer.partitionBy(partition_cols).parquet(f"{self.path}/data/{load_id}")
        if key_cols:
            return compute_key_ranges(
                self._scan(staged_version, [load_id]), input_part_name(), key_cols
            )
        return dict.fromkeys(self.folders_in(load_id, layout))

    def folders_in(self, load_id: str, layout: Layout) -> list[str]:
        """List the parts (leaf directories) created by a write without key columns."""
        leaf_pattern = "/".join(
            ["data", load_id, *("*=*" for _ in layout.folder_columns)]
        )
        return [name.removeprefix("data/") for name in self._folder.find(leaf_pattern)]

    def publish(
        self,
        base: Version,
        schema: StructType,
        new_parts: Mapping[str, KeyRange | None],
        replaced_parts: Sequence[str],
        delivery: DeliveryId | None,
        properties: Mapping,
    ) -> Version:
        """Commit the version after ``base``, swapping ``replaced_parts`` for ``new_parts``."""
        removed = set(replaced_parts)
        next_version = Version(
            number=base.number + 1,
            schema=_merge_schemas(base.schema, schema),
            layout=base.layout,
            parts={
                part: key_range
                for part, key_range in base.parts.items()
                if part not in removed
            }
            | new_parts,
            appended=[] if replaced_parts else list(new_parts),
            properties=base.properties | properties,
            deliveries=base.deliveries | dict([delivery] if delivery else []),
        )
        return self.version_files.store(next_version)

    def _parts_holding(self, version: Version, keys_df: DataFrame) -> list[str]:
        candidates = _candidate_parts(version, keys_df)
        if not candidates:
            return []
        existing_df = self._scan(version, candidates).withColumn(
            "__cf_file", input_part_name()
        )
        matched_df = (
            existing_df.join(keys_df, keys_df.columns, "left_semi")
            .select("__cf_file")
            .distinct()
        )
        files = [PurePosixPath(file) for (file,) in matched_df.collect()]
        matched_paths = {str(path) for file in files for path in (file, file.parent)}
        return [part for part in candidates if part in matched_paths]

    def _scan(self, version: Version, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, including their partition columns."""
        partition_fields = [StructField(LOAD_ID_COLUMN, StringType())]
        if version.layout.day_column:
            partition_fields.append(StructField(version.layout.day_name, DateType()))
        return (
            self.spark.read.schema(StructType(version.schema.fields + partition_fields))
            .option("basePath", f"{self.path}/data")
            .parquet(*(escape_glob(f"{self.path}/data/{part}") for part in parts))
        )

    def _commit(
        self,
        base: Version,
        rows: DataFrame,
        replaced_parts: Sequence[str],
        delivery: DeliveryId | None,
        properties: dict,
    ) -> Version:
        schema = _merge_schemas(base.schema, rows.schema)
        new_parts = self.write_parts(rows, base.layout)
        return self.publish(
            base, schema, new_parts, replaced_parts, delivery, properties
        )


def new_load_id() -> str:
    """Generate a unique directory name for a write."""
    return f"{LOAD_ID_COLUMN}={uuid.uuid4().hex}"


def max_rows_per_file(spark: SparkSession, layout: Layout) -> int:
    """Return the maximum number of rows per file, or 0 for no limit."""
    limit = int(spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)))
    return limit if layout.key_columns else 0


def input_part_name() -> Column:
    """Return each row's source file as a part name, relative to ``data/``."""
    relative_path = f"concat('{LOAD_ID_COLUMN}=', substring_index(_metadata.file_path, '/{LOAD_ID_COLUMN}=', -1))"
    return expr(f"url_decode(replace({relative_path}, '+', '%2B'))")


def prune_parts_by_day(
    version: Version, start_date: date | None, end_date: date
) -> list[str]:
    days = {part: get_partition_day(part, version.layout) for part in version.parts}
    return [
        part
        for part, day in days.items()
        if str(start_date or "") <= day <= str(end_date)
    ]


def get_partition_day(part: str, layout: Layout) -> str:
    """Return a part's day partition value, e.g. ``2024-01-29``; empty if not partitioned by day."""
    return part.partition(f"/{layout.day_name}=")[2].partition("/")[0]


def _candidate_parts(version: Version, keys_df: DataFrame) -> list[str]:
    """Return the parts that may contain the given keys.

    Key ranges cover only the table's key columns, so lookups on other columns are not pruned.
    """
    if set(keys_df.columns) != set(version.layout.key_columns):
        return list(version.parts)
    return prune_parts_by_key_range(version.parts, keys_df, version.layout.key_columns)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for name in set(existing.names) & set(incoming.names):
        old_type, new_type = (
            schema[name].dataType.simpleString() for schema in (existing, incoming)
        )
        if old_type != new_type:
            raise LoadRefused(f"column {name} is stored as {old_type}, not {new_type}")
    return StructType(
        existing.fields
        + [field for field in incoming if field.name not in existing.names]
    )
