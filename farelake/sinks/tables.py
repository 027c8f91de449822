"""Catalog tables: day-partitioned, clustered loads, appends with schema checks, and views.

Layout of a fact table: one directory per calendar day of a timestamp (a real, hidden column,
``pickup_day``), and rows inside each file sorted by the clustering keys so Parquet row-group
statistics skip data for key filters. Before the write, rows are rebalanced by day with the
``rebalance`` hint: AQE gathers each day into few, well-sized tasks and splits a day that is too
large for one task, so a hot day never becomes a straggler and no sampling pass is needed.

Tables are external. Replacing one writes a new version folder below the table's path, registers it
under another name with all its partitions, and then gives it the table's name. So a write that fails
or is stopped leaves the old table as it was, and no reader meets a table that is being filled.
:func:`publish` replaces several tables together with the view that joins them. Folders of earlier
versions are left for the storage's retention rules to remove.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A batch's columns do not fit the table it is appended to."""


def with_day(df: DataFrame, ts_col: str, day_col: str) -> DataFrame:
    return df.withColumn(day_col, F.to_date(F.col(ts_col)))


def clustered_layout(df: DataFrame, day_col: str, keys: Sequence[str]) -> DataFrame:
    """Rebalance by day (AQE splits hot days) and sort each task's rows by day, then keys."""
    return df.hint("rebalance", day_col).sortWithinPartitions(day_col, *keys)


def new_version(path: str) -> str:
    """A folder below ``path`` that nothing has written to yet."""
    return f"{path}/version-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Version:
    """Complete content of a table that no table shows yet; ``layout`` as :func:`table_layout` has it."""

    table: str
    folder: str
    schema: T.StructType
    layout: tuple[str, str, Sequence[str]] | None = None


def stage_partitioned_table(df: DataFrame, table: str, path: str, *, ts_col: str, day_col: str,
                            keys: Sequence[str]) -> Version:
    """Write what ``table`` is to hold, partitioned by the day of ``ts_col`` and clustered by ``keys``."""
    out = clustered_layout(with_day(df, ts_col, day_col), day_col, keys)
    version = Version(table, new_version(path), out.schema, (ts_col, day_col, tuple(keys)))
    out.write.partitionBy(day_col).parquet(version.folder)
    return version


def stage_table(df: DataFrame, table: str, path: str) -> Version:
    """Write what a plain, unpartitioned ``table`` is to hold."""
    version = Version(table, new_version(path), df.schema)
    df.write.parquet(version.folder)
    return version


def _register(spark: SparkSession, version: Version) -> str:
    """A table of its own, with a name that is new, over the files of ``version``."""
    name = f"{version.table[:-1]}__{uuid.uuid4().hex}`"
    columns = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in version.schema.fields)
    partitions = properties = ""
    if version.layout:
        ts_col, day_col, keys = version.layout
        partitions = f" PARTITIONED BY (`{day_col}`)"
        properties = (f" TBLPROPERTIES ('farelake.day_source' = '{ts_col}', 'farelake.day_column' = '{day_col}', "
                      f"'farelake.cluster_keys' = '{','.join(keys)}')")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partitions} LOCATION '{version.folder}'{properties}")
    if version.layout:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def replace_table(spark: SparkSession, version: Version) -> None:
    """Let the version's table show it, whatever the table held before."""
    name = _register(spark, version)
    spark.sql(f"DROP TABLE IF EXISTS {version.table}")
    spark.sql(f"ALTER TABLE {name} RENAME TO {version.table}")


def publish(spark: SparkSession, versions: Sequence[Version], view_sql: Callable[..., str]) -> None:
    """Replace tables and the view over them so that the view shows all of the old or all of the new.

    ``view_sql`` gives the view's statement for the names of the tables, in the order of ``versions``. The
    view first changes over, in one step, to tables of its own over the new files; it goes back to the
    tables by their names when all of these are replaced. A run that is stopped in between leaves the
    view whole, and running it again completes the rest.
    """
    shown = [_register(spark, version) for version in versions]
    spark.sql(view_sql(*shown))
    for version in versions:
        replace_table(spark, version)
    spark.sql(view_sql(*[version.table for version in versions]))
    for name in shown:
        spark.sql(f"DROP TABLE {name}")


def write_partitioned_table(df: DataFrame, table: str, path: str, *, ts_col: str, day_col: str,
                            keys: Sequence[str]) -> None:
    """Replace ``table`` with ``df``, partitioned by the day of ``ts_col`` and clustered by ``keys``."""
    replace_table(df.sparkSession, stage_partitioned_table(df, table, path, ts_col=ts_col, day_col=day_col, keys=keys))


def table_layout(spark: SparkSession, table: str) -> tuple[str, str, list[str]] | None:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if "farelake.day_column" not in props:
        return None
    keys = [k for k in props.get("farelake.cluster_keys", "").split(",") if k]
    return props["farelake.day_source"], props["farelake.day_column"], keys


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder of the version that ``table`` shows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def write_table(df: DataFrame, table: str, path: str) -> None:
    """Replace a plain, unpartitioned table."""
    replace_table(df.sparkSession, stage_table(df, table, path))


def _data_columns(spark: SparkSession, table: str) -> list[T.StructField]:
    layout = table_layout(spark, table)
    hidden = {layout[1]} if layout else set()
    return [f for f in spark.table(table).schema.fields if f.name not in hidden]


def _check_types(batch: DataFrame, fields: Sequence[T.StructField]) -> None:
    have = {f.name.lower(): f.dataType for f in batch.schema.fields}
    for f in fields:
        t = have.get(f.name.lower())
        if t is not None and t != f.dataType and not isinstance(t, T.NullType):
            raise SchemaMismatch(f"column {f.name} is {t.simpleString()} in the batch, "
                                 f"{f.dataType.simpleString()} in the table")


def _aligned(batch: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    have = {c.lower(): c for c in batch.columns}
    return batch.select(*[
        (F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in fields])


def _insert(batch: DataFrame, table: str, overwrite: bool = False) -> None:
    spark = batch.sparkSession
    layout = table_layout(spark, table)
    if layout:
        ts_col, day_col, keys = layout
        batch = clustered_layout(with_day(batch, ts_col, day_col), day_col, keys)
    batch.write.insertInto(table, overwrite=overwrite)


def append_strict(batch: DataFrame, table: str) -> None:
    """Append rows whose columns are exactly the table's; any difference raises before writing."""
    fields = _data_columns(batch.sparkSession, table)
    table_names = {f.name.lower() for f in fields}
    batch_names = {c.lower() for c in batch.columns}
    if table_names != batch_names:
        raise SchemaMismatch(f"batch columns differ from {table}: extra {sorted(batch_names - table_names)}, "
                             f"missing {sorted(table_names - batch_names)}")
    _check_types(batch, fields)
    _insert(_aligned(batch, fields), table)


def append_add_fields(batch: DataFrame, table: str) -> None:
    """Append rows, first adding columns the table lacks; older rows read null in them.

    A column the batch lacks is written as a typed null; a column whose type differs raises.
    """
    fields = add_missing_columns(batch, table)
    _insert(_aligned(batch, fields), table)


def add_missing_columns(batch: DataFrame, table: str) -> list[T.StructField]:
    """Add to ``table`` the columns of ``batch`` it lacks (older rows read null in them) after
    checking that shared columns keep their types; returns the table's data columns."""
    spark = batch.sparkSession
    fields = _data_columns(spark, table)
    _check_types(batch, fields)
    known = {f.name.lower() for f in fields}
    new = [f for f in batch.schema.fields if f.name.lower() not in known]
    if new:
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        fields = _data_columns(spark, table)
    return fields


def _ddl_type(dtype: T.DataType) -> str:
    return "DOUBLE" if isinstance(dtype, T.NullType) else dtype.simpleString()


def stacked_periods(periods: Sequence[DataFrame]) -> DataFrame:
    """Ordered period batches as one frame.

    Later periods may add columns, which are null for the rows of earlier ones; a column that changes
    its type raises.
    """
    for n, batch in enumerate(periods[1:], 1):
        for earlier in periods[:n]:
            _check_types(batch, earlier.schema.fields)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), periods)


def load_periods(periods: Sequence[DataFrame], table: str, path: str, *, ts_col: str, day_col: str,
                 keys: Sequence[str]) -> None:
    """Rebuild a table from ordered period batches in one write; see :func:`stacked_periods`."""
    write_partitioned_table(stacked_periods(periods), table, path, ts_col=ts_col, day_col=day_col, keys=keys)


def replace_days(batch: DataFrame, table: str, first_day: dt.date, last_day: dt.date) -> None:
    """Replace the table's day partitions in ``[first_day, last_day]`` with ``batch``.

    Days the batch carries are overwritten (dynamic partition overwrite); days in the range that
    the batch lacks are dropped afterwards. Both steps are idempotent, so rerunning after a stop
    part way converges to the same table.
    """
    spark = batch.sparkSession
    ts_col, day_col, keys = table_layout(spark, table)
    fields = _data_columns(spark, table)
    _check_types(batch, fields)
    aligned = _aligned(batch, fields)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _insert(aligned, table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    kept = {r[0] for r in aligned.select(F.to_date(ts_col)).distinct().collect()}
    empty_row = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
    for day in _partition_days(spark, table, day_col):
        if first_day <= day <= last_day and day not in kept:
            spec = f"{day_col} = DATE'{day.isoformat()}'"
            # Overwriting the day with no rows makes Spark delete its files; then forget it.
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {empty_row} WHERE 1 = 0")
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def add_to_days(batch: DataFrame, table: str, folder: str, days: Sequence[dt.date]) -> None:
    """Add ``batch``, which has the day column, to the partitions of ``days``, each exactly once.

    A day's old and new rows are written together below ``folder``, and then the partition changes over
    to them. Days that lie there already are left alone, so running this again with the same ``folder``
    completes what a stopped run has begun. Rows of other days aren't read.
    """
    spark = batch.sparkSession
    _, day_col, keys = table_layout(spark, table)
    known = set(_partition_days(spark, table, day_col))

    def spec(day: dt.date) -> str:
        return f"{table} PARTITION (`{day_col}` = DATE'{day.isoformat()}')"

    def location(day: dt.date) -> str:
        told = spark.sql(f"DESCRIBE TABLE EXTENDED {spec(day)}").where("col_name = 'Location'").first()
        return told["data_type"]

    marker = "/" + folder.rstrip("/").rsplit("/", 1)[-1] + "/"
    left = [day for day in days if day not in known or marker not in location(day)]
    if not left:
        return
    fields = spark.table(table).schema.fields
    _check_types(batch, fields)
    rows = spark.table(table).unionByName(_aligned(batch, fields)).where(F.col(day_col).isin(left))
    attempt = f"{folder}/{uuid.uuid4().hex}"
    clustered_layout(rows, day_col, keys).write.partitionBy(day_col).parquet(attempt)
    for day in left:
        target = f"'{attempt}/{day_col}={day.isoformat()}'"
        if day in known:
            spark.sql(f"ALTER TABLE {spec(day)} SET LOCATION {target}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION (`{day_col}` = DATE'{day.isoformat()}') LOCATION {target}")
    spark.catalog.refreshTable(table.replace("`", ""))


def _partition_days(spark: SparkSession, table: str, day_col: str) -> list[dt.date]:
    days = []
    for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = r[0].split("=", 1)[1]
        if value != "__HIVE_DEFAULT_PARTITION__":
            days.append(dt.date.fromisoformat(value))
    return days


def replace_rows(batch: DataFrame, table: str, path: str, keep_condition) -> None:
    """Replace the rows of a small unpartitioned table that fail ``keep_condition`` with ``batch``.

    The new content is written beside the old, then the table changes over in one step, so a stop at
    any point leaves either the old or the new rows, and a rerun finishes.
    """
    spark = batch.sparkSession
    fields = _data_columns(spark, table)
    _check_types(batch, fields)
    version = new_version(path)
    spark.table(table).where(keep_condition).unionByName(_aligned(batch, fields)).write.parquet(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A table's data columns, without the hidden day partition column."""
    return spark.table(table).select(*[f.name for f in _data_columns(spark, table)])


def read_window(spark: SparkSession, table: str, start, end) -> DataFrame:
    """Rows of a day-partitioned table with ``start <= ts < end``, reading only the days touched.

    The day predicate goes on the partition column, so Spark lists and scans only those
    directories; the exact bound on the timestamp is then pushed into the Parquet scan.
    """
    from farelake.operators.filters import day_bounds, in_window

    ts_col, day_col, _ = table_layout(spark, table)
    first, last = day_bounds(start, end)
    return read_table_where(spark, table, F.col(day_col).between(F.lit(first), F.lit(last))
                            & in_window(ts_col, start, end))


def read_table_where(spark: SparkSession, table: str, condition) -> DataFrame:
    columns = [f.name for f in _data_columns(spark, table)]
    return spark.table(table).where(condition).select(*columns)


def create_view(spark: SparkSession, ddl: str) -> None:
    spark.sql(ddl)


def run_sql_transform(spark: SparkSession, sql_text: str, tables: dict[str, str], **args) -> DataFrame:
    """Run one SQL statement whose table names are parameters, e.g. ``FROM IDENTIFIER(:trips)``."""
    return spark.sql(sql_text, args={**tables, **args})
