"""Catalog tables stored as Parquet: definitions and every write mode the jobs use.

Plain Parquet tables cannot ``MERGE``, ``DELETE`` or overwrite a table they
read from.  So the new content of whatever changes is first stored complete in a
table of its own, beside the target, and then written into the target.  A job
that fails before the first step is done leaves the target as it was.  One that
stops later is finished from the stored content by the next change to the table,
or by :func:`ensure_table`.  Only the partitions that change are rewritten: their
keys are collected (one row per partition, bounded by the partition count) and
used as static filters so Catalyst prunes the scan.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.local import rows_frame

HIDDEN_PROPERTY = "strata.hidden_columns"
CLUSTER_PROPERTY = "strata.cluster_by"
REQUIRE_FILTER_PROPERTY = "require_partition_filter"
# Stored bytes that one task of a partitioned write takes; in memory they are several times as large.
BYTES_PER_TASK = 16 << 20
# Spark gives a source whose size it doesn't know more bytes than any table has.
UNKNOWN_SIZE = 1 << 60


class PartitionFilterRequired(ValueError):
    """Raised when a table demands a partition filter and none was given."""


class MergeConflict(ValueError):
    """Raised when several source rows match one target row of an upsert."""


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table: columns in order, partitioning, clustering and options.

    ``cluster_by`` keeps rows with near keys in the same files (range
    partitioning plus a sort inside each write).  ``hidden`` columns are
    partition columns filled by the engine, left out of :func:`read_table`.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    comment: str | None = None
    properties: dict = field(default_factory=dict)
    hidden: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def data_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.partition_by]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl())

    def with_name(self, name: str) -> "TableSpec":
        return TableSpec(name, self.columns, self.partition_by, self.cluster_by, self.comment,
                         dict(self.properties), self.hidden)


def _view(df: DataFrame) -> str:
    name = f"_strata_src_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(name)
    return name


def _lit_sql(value) -> str:
    import datetime as dt
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_clause(values: dict) -> str:
    return "PARTITION (" + ", ".join(f"`{k}` = {_lit_sql(v)}" for k, v in values.items()) + ")"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def ensure_table(spark: SparkSession, table: str, spec: TableSpec) -> str:
    """``CREATE TABLE IF NOT EXISTS``: an existing table keeps its rows and definition.

    A change that an earlier job left half done is finished.
    """
    parts = [f"CREATE TABLE IF NOT EXISTS {table} ({spec.ddl()}) USING parquet"]
    if spec.partition_by:
        parts.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_by) + ")")
    if spec.comment:
        parts.append("COMMENT " + _lit_sql(spec.comment))
    props = _stated_properties(spec)
    if props:
        parts.append("TBLPROPERTIES (" + ", ".join(f"{_lit_sql(k)} = {_lit_sql(str(v))}" for k, v in props.items()) + ")")
    spark.sql(" ".join(parts))
    finish_changes(spark, table)
    return table


def _stated_properties(spec: TableSpec) -> dict:
    """Table properties that a definition asks for."""
    props = dict(spec.properties)
    if spec.hidden:
        props[HIDDEN_PROPERTY] = ",".join(spec.hidden)
    if spec.cluster_by:
        props[CLUSTER_PROPERTY] = ",".join(spec.cluster_by)
    return props


def drop_tables(spark: SparkSession, tables: list[str]) -> None:
    """``DROP TABLE IF EXISTS`` for each name (managed data goes with it)."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {t}")


def properties(spark: SparkSession, table: str) -> dict:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def set_properties(spark: SparkSession, table: str, props: dict) -> None:
    body = ", ".join(f"{_lit_sql(k)} = {_lit_sql(str(v))}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({body})")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    ident = table.replace("`", "")
    return [c.name for c in spark.catalog.listColumns(ident) if c.isPartition]


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def write_parallelism(spark: SparkSession, df: DataFrame | None = None) -> int:
    """Tasks for a partitioned write: the session's shuffle partition count, or more for a large ``df``.

    An explicit count keeps AQE from coalescing a small but wide write (many
    table partitions) into one task that would create every file in turn.
    Each task sorts its rows, so the count follows the stored size of what ``df``
    reads: a task's share then fits in memory however large the input is.
    """
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df is None:
        return tasks
    read = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(read.apply(i).stats().sizeInBytes())) for i in range(read.size())]
    return max(tasks, sum(s for s in sizes if s < UNKNOWN_SIZE) // BYTES_PER_TASK + 1)


def _cluster(df: DataFrame, spec: TableSpec | None) -> DataFrame:
    """Range-partition and sort on partition + cluster keys before a write.

    Range bounds are sampled, so a hot key (one customer holding a tenth of
    all sales) is split across tasks by the following keys instead of landing
    in one task.
    """
    if spec is None or not spec.cluster_by:
        return df
    keys = [*spec.partition_by, *spec.cluster_by]
    keys = [k for k in keys if k in df.columns]
    return df.repartitionByRange(write_parallelism(df.sparkSession, df), *keys).sortWithinPartitions(*keys)


def insert(df: DataFrame, table: str, spec: TableSpec | None = None, columns: list[str] | None = None,
           static_partition: dict | None = None, overwrite: bool = False) -> None:
    """``INSERT [OVERWRITE] t [PARTITION (...)] [(cols)] SELECT``.

    Columns are matched by name: those in ``columns``, or all of the table.  A static partition spec limits an overwrite to
    exactly that partition, which also clears it when ``df`` is empty.
    """
    spark = df.sparkSession
    df = _cluster(df, spec)
    static_partition = static_partition or {}
    target_cols = columns
    if target_cols is None:
        target_cols = [c for c in table_columns(spark, table) if c not in static_partition]
    view = _view(df.select(*target_cols) if columns is None else df.select(*columns))
    verb = "INSERT OVERWRITE TABLE" if overwrite else "INSERT INTO"
    part = partition_clause(static_partition) if static_partition else ""
    col_list = "(" + ", ".join(f"`{c}`" for c in columns) + ")" if columns is not None else ""
    spark.sql(f"{verb} {table} {part} {col_list} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def append(df: DataFrame, table: str, spec: TableSpec | None = None, columns: list[str] | None = None,
           static_partition: dict | None = None) -> None:
    """Append rows, by name: into all columns of the table or only the named ``columns``."""
    insert(df, table, spec, columns, static_partition, overwrite=False)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append rows column by column in order, whatever the columns are called.

    Spark refuses a different number of columns and types that don't fit before it
    writes; a value that is too large for its column fails the write as a whole.
    """
    view = _view(df)
    try:
        df.sparkSession.sql(f"INSERT INTO {table} SELECT * FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)


def replace_partition(df: DataFrame, table: str, values: dict, spec: TableSpec | None = None) -> None:
    """Replace exactly one partition: rerun-safe, and an empty batch empties it."""
    insert(df, table, spec, static_partition=values, overwrite=True)


def truncate(spark: SparkSession, table: str) -> None:
    spark.sql(f"TRUNCATE TABLE {table}")


def reload(df: DataFrame, table: str) -> None:
    """Empty a table, keep its definition, refill it: all of ``df`` or, if that fails, the old rows."""
    spark = df.sparkSession
    finish_changes(spark, table)
    parts = partition_columns(spark, table)
    old = [tuple(r) for r in spark.table(table).select(*parts).distinct().collect()] if parts else []
    rewrite_partitions(df, table, old)


def create_like(df: DataFrame, table: str) -> str:
    """Create an empty table with ``df``'s schema if it does not exist."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")
    return table


def replace_table(df: DataFrame, table: str, spec: TableSpec) -> None:
    """Full refresh: replace the definition and all rows.

    ``df`` may read from ``table``.  If it can't be computed, the old table stays.
    The rows are written once: a table without partitions or clustering takes over the
    stored files, and only its name changes.
    """
    spark = df.sparkSession
    if spec.partition_by or spec.cluster_by:
        stored = _store_changes(df, table, spec.schema(), [], {REPLACES_PROPERTY: "prepared"})
        set_properties(spark, stored, {REPLACES_PROPERTY: "begun"})
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        ensure_table(spark, table, spec)
        return
    stored = _store_changes(df, table, spec.schema(), [], {**_stated_properties(spec), REPLACES_PROPERTY: "prepared"},
                            marked=False, comment=spec.comment)
    set_properties(spark, stored, {REPLACES_PROPERTY: "begun"})
    # Changes that were stored for the old table must not reach the new one.
    drop_tables(spark, [table, *(t for t in stored_changes(spark, table) if t != stored)])
    _take_over(spark, stored, table)


def _take_over(spark: SparkSession, stored: str, table: str) -> None:
    """Give stored content the name of the table that it replaces."""
    spark.sql(f"ALTER TABLE {stored} RENAME TO {table}")
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({_lit_sql(REPLACES_PROPERTY)})")


def register_stored(spark: SparkSession, db: str, location: str, specs: list[TableSpec]) -> list[str]:
    """Register tables whose files lie below ``location`` in a catalog that doesn't know them.

    Tables get their definition from ``specs`` and all partitions that are stored; no row is
    read or written.  They are managed tables, as before.  A spec without columns takes them
    from the files.  Tables that are registered, or have no files, are passed over.
    Returns the names of the tables registered.
    """
    location = location.rstrip("/")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = lambda p: jvm.org.apache.hadoop.fs.Path(p)
    fs = path(location).getFileSystem(conf)
    found = [s for s in specs if fs.exists(path(f"{location}/{s.name}")) and not table_exists(spark, f"{db}.{s.name}")]
    # A managed table can't be created over files, but it can be moved to them.
    aside = f"{location}/_registering_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    spark.sql(f"ALTER DATABASE `{db}` SET LOCATION '{aside}'")
    try:
        for spec in found:
            table, stored = f"`{db}`.`{spec.name}`", f"{location}/{spec.name}"
            if not spec.columns:
                fields = spark.read.parquet(stored).schema
                spec = replace(spec, columns=tuple((f.name, f.dataType.simpleString()) for f in fields))
            ensure_table(spark, table, spec)
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{stored}'")
            if spec.partition_by:
                spark.sql(f"MSCK REPAIR TABLE {table}")
    finally:
        spark.sql(f"ALTER DATABASE `{db}` SET LOCATION '{location}'")
        fs.delete(path(aside), True)
    return [s.name for s in found]


def read_table(spark: SparkSession, table: str, partition_filter: Column | str | dict | None = None,
               include_hidden: bool = False) -> DataFrame:
    """Read a table, applying its require-partition-filter mark and hiding engine columns.

    ``partition_filter`` may be a Column, a SQL predicate or ``{column: [values]}``.
    A table marked ``require_partition_filter`` refuses reads whose filter does
    not reach its partition columns.
    """
    props = properties(spark, table)
    df = spark.table(table)
    if isinstance(partition_filter, dict):
        cond = F.lit(True)
        for k, vals in partition_filter.items():
            vals = list(vals) if isinstance(vals, (list, tuple, set, frozenset)) else [vals]
            cond = cond & F.col(k).isin(vals)
        partition_filter = cond
    if isinstance(partition_filter, str):
        partition_filter = F.expr(partition_filter)
    if partition_filter is not None:
        df = df.where(partition_filter)
    if props.get(REQUIRE_FILTER_PROPERTY, "false").lower() == "true":
        parts = partition_columns(spark, table)
        # Spark folds a filter that nothing can pass, so the plan alone doesn't tell.
        read = columns_read(spark.table(table), partition_filter) if partition_filter is not None else set()
        if not read & set(parts) or not (read <= set(parts) or _prunes(df, parts)):
            raise PartitionFilterRequired(
                f"{table} requires a filter on partition column(s) {', '.join(parts)}")
    hidden = [c for c in props.get(HIDDEN_PROPERTY, "").split(",") if c]
    if hidden and not include_hidden:
        df = df.drop(*hidden)
    return df


def _prunes(df: DataFrame, parts: list[str]) -> bool:
    """Whether a part of the filter of ``df`` reaches a partition column in the scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(p in found for found in re.findall(r"PartitionFilters: \[([^\]]*)\]", plan) for p in parts)


def cluster_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns that the table's definition keeps its rows sorted by."""
    return [c for c in properties(spark, table).get(CLUSTER_PROPERTY, "").split(",") if c]


def range_keys(df: DataFrame, table: str) -> list[Column]:
    """What rows of ``table`` are dealt out by: its partition columns, then its clustering columns.

    Without clustering columns, the first column and a hash of all columns take their place.
    Spark samples these keys to the driver, so they leave out wide columns.
    """
    spark = df.sparkSession
    parts, clustered = partition_columns(spark, table), cluster_columns(spark, table)
    plain = [c for c in table_columns(spark, table) if isinstance(df.schema[c].dataType, T.AtomicType)]
    keys = [F.col(c) for c in dict.fromkeys([*parts, *(clustered or plain[:1])])]
    return keys if clustered else [*keys, F.xxhash64(*plain)]


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Dynamic partition overwrite: replace exactly the partitions present in ``df``.

    ``df`` must hold the table's columns; they are selected in table order.  Rows are
    dealt out in ranges of their :func:`range_keys`, so a large partition is written by
    several tasks, a task writes few partitions, and rows with near keys stay in the same files.
    """
    spark = df.sparkSession
    cols = table_columns(spark, table)
    keys = range_keys(df, table)
    df = df.repartitionByRange(write_parallelism(spark, df), *keys).sortWithinPartitions(*keys)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*cols).write.insertInto(table.replace("`", ""), overwrite=True)
    finally:
        spark.conf.set(key, before)


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column (bounded by the partition count)."""
    return [r[0] for r in df.select(column).distinct().collect()]


# --------------------------------------------------------------------------- changes that survive a stop
CHANGES_PREFIX = "_changes_"
REPLACES_PROPERTY = "strata.replaces_table"
LIVE = "_live"  # false in rows that only name a partition of which the old content goes


def _split_name(table: str) -> tuple[str, str]:
    """(database with a dot, or nothing; table)."""
    db, dot, name = table.replace("`", "").rpartition(".")
    return (f"`{db}`." if dot else ""), name


def _store_changes(rows: DataFrame, table: str, schema: T.StructType, affected: list[tuple],
                   props: dict | None = None, marked: bool = True, comment: str | None = None) -> str:
    """Store new content for ``table`` beside it.  The stored table appears only once it is complete.

    Content that is not ``marked`` has exactly the columns of ``schema``.
    """
    spark = rows.sparkSession
    db, name = _split_name(table)
    stored = f"{db}`{CHANGES_PREFIX}{uuid.uuid4().hex[:10]}_{name.lower()}`"
    content = rows.select(*schema.names).to(schema)
    if marked:
        content = content.withColumn(LIVE, F.lit(True))
    if affected:
        parts = [schema[c] for c in partition_columns(spark, table)]
        marks = rows_frame(spark, affected, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts))
        content = content.unionByName(marks.withColumn(LIVE, F.lit(False)), allowMissingColumns=True)
    view = _view(content)
    listed = ", ".join(f"{_lit_sql(k)} = {_lit_sql(str(v))}" for k, v in (props or {}).items())
    try:
        spark.sql(f"CREATE TABLE {stored} USING parquet {f'COMMENT {_lit_sql(comment)}' if comment else ''} "
                  f"{f'TBLPROPERTIES ({listed})' if listed else ''} AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return stored


def stored_changes(spark: SparkSession, table: str) -> list[str]:
    """Names of the tables that hold stored changes of ``table``."""
    db, name = _split_name(table)
    found = spark.sql(f"SHOW TABLES {f'IN {db[:-1]}' if db else ''} LIKE '{CHANGES_PREFIX}*_{name.lower()}'").collect()
    return [f"{db}`{r['tableName']}`" for r in found
            if re.fullmatch(f"{CHANGES_PREFIX}[0-9a-f]{{10}}_{re.escape(name.lower())}", r["tableName"])]


def finish_changes(spark: SparkSession, table: str) -> None:
    """Write stored changes into ``table`` and drop them.  Repeating a half-done write is harmless."""
    for stored in stored_changes(spark, table):
        # A replacement that was only prepared has left the old table as it was.
        if properties(spark, stored).get(REPLACES_PROPERTY) != "prepared":
            _apply_changes(spark, spark.table(stored), table)
        spark.sql(f"DROP TABLE {stored}")


def _apply_changes(spark: SparkSession, changes: DataFrame, table: str) -> None:
    rows = changes.where(LIVE).drop(LIVE) if LIVE in changes.columns else changes
    parts = partition_columns(spark, table)
    if not parts:
        order = cluster_columns(spark, table)
        if order:
            rows = rows.repartitionByRange(write_parallelism(spark, rows), *order).sortWithinPartitions(*order)
        insert(rows, table, overwrite=True)
        return
    # A partition with marks only gets no rows, so its old content has to be dropped.
    kept = changes.groupBy(*parts).agg(F.max(LIVE).alias(LIVE)).collect()
    if any(r[LIVE] for r in kept):
        overwrite_partitions(rows, table)
    drop_partitions(spark, table, [r.asDict() for r in kept if not r[LIVE]], parts)


def drop_partitions(spark: SparkSession, table: str, keys: list[dict], parts: list[str]) -> None:
    """Drop the partitions with these keys, if they exist."""
    for i in range(0, len(keys), 100):
        clauses = ", ".join(partition_clause({c: k[c] for c in parts}) for k in keys[i:i + 100])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {clauses}")


def rewrite_partitions(new_rows: DataFrame, table: str, affected: list[tuple]) -> None:
    """Replace the ``affected`` partitions (full keys) of ``table`` with ``new_rows``.

    ``new_rows`` holds the complete new content of those partitions and may read from
    the table.  An affected partition that gets no rows is dropped, so no stale copy
    stays behind.  A table without partitions is replaced as a whole.
    """
    spark = new_rows.sparkSession
    _store_changes(new_rows, table, spark.table(table).schema, affected)
    finish_changes(spark, table)


def columns_read(df: DataFrame, predicate: Column | str) -> set[str]:
    """Names of the columns of ``df`` that a filter reads."""
    found = df.where(predicate)._jdf.queryExecution().analyzed().condition().references().toSeq()
    read = {found.apply(i).name().lower() for i in range(found.size())}
    return {c for c in df.columns if c.lower() in read}


def delete_where(spark: SparkSession, table: str, predicate: Column | str) -> None:
    """Delete rows where ``predicate`` is true; rows where it is false or NULL stay.

    A predicate on partition columns only drops whole partitions.  Otherwise
    only the partitions holding a matching row are rewritten.
    """
    finish_changes(spark, table)
    hit = F.coalesce(F.expr(predicate) if isinstance(predicate, str) else predicate, F.lit(False))
    parts = partition_columns(spark, table)
    df = spark.table(table)
    if parts and columns_read(df, hit) <= set(parts):
        drop_partitions(spark, table, [r.asDict() for r in df.where(hit).select(*parts).distinct().collect()], parts)
    else:
        _delete(df, table, parts, lambda rows: rows.where(hit), lambda rows: rows.where(~hit))


def delete_keys(spark: SparkSession, table: str, column: str, keys: DataFrame) -> None:
    """Delete rows whose ``column`` is among ``keys``, a frame of one column; NULL is never among them."""
    finish_changes(spark, table)
    listed = keys.toDF("_key").distinct()
    match = lambda how: lambda rows: rows.join(listed, F.col(column) == F.col("_key"), how)
    _delete(spark.table(table), table, partition_columns(spark, table), match("left_semi"), match("left_anti"))


def _delete(df: DataFrame, table: str, parts: list[str], matching: Callable[[DataFrame], DataFrame],
            others: Callable[[DataFrame], DataFrame]) -> None:
    """Keep only the ``others`` in every partition that has ``matching`` rows."""
    if not parts:
        if matching(df).limit(1).count():
            rewrite_partitions(others(df), table, [])
        return
    affected = matching(df).select(*parts).distinct().collect()
    if affected:
        rewrite_partitions(others(_in_partitions(df, parts, affected)), table, [tuple(r) for r in affected])


def _in_partitions(df: DataFrame, parts: list[str], keys: list) -> DataFrame:
    """Rows of the partitions with these keys; the first column prunes the scan."""
    values = {k[0] for k in keys}
    first = F.col(parts[0]).isin([v for v in values if v is not None])
    df = df.where(first | F.col(parts[0]).isNull() if None in values else first)
    if len(parts) == 1:
        return df
    ddl = ", ".join(f"`_k{i}` {df.schema[c].dataType.simpleString()}" for i, c in enumerate(parts))
    wanted = rows_frame(df.sparkSession, [tuple(k) for k in keys], ddl)
    same = F.lit(True)
    for i, c in enumerate(parts):
        same &= F.col(c).eqNullSafe(F.col(f"_k{i}"))
    return df.join(wanted, same, "left_semi")


def upsert(table: str, source: DataFrame, key: str, part_col: str,
           update_cols: list[str], check_conflicts: bool = True, source_partitions: list | None = None) -> dict:
    """``MERGE`` on one key: update matched rows, insert the rest, keep untouched rows.

    ``source`` should be staged; ``source_partitions`` may name its partition
    values when the caller knows them.  NULL keys never match.  If any target row is
    matched by two or more source rows, :class:`MergeConflict` is raised before
    anything is written.  Only partitions that hold a matched row or receive a
    new row are rewritten.  The target side is never shuffled for the key
    lookup: source keys are the build side of an inner join against the
    target's key column, and AQE broadcasts them when they are small.
    """
    spark = source.sparkSession
    finish_changes(spark, table)
    target = spark.table(table)
    cols = table_columns(spark, table)
    s_keys = source.where(F.col(key).isNotNull()).select(key).distinct()
    # Target rows hit by the batch.  They are read only before the target is
    # overwritten (the new rows are stored first), so a cache is safe here.
    matched = target.select(key, part_col).join(s_keys, key, "inner").cache()
    if check_conflicts:
        multi = (source.where(F.col(key).isNotNull()).groupBy(key).count().where("count >= 2")
                 .join(matched.select(key).distinct(), key, "left_semi"))
        if multi.limit(1).count():
            matched.unpersist()
            raise MergeConflict(f"target keys of {table} match several source rows")
    incoming = source_partitions if source_partitions is not None else partition_values(source, part_col)
    affected = set(partition_values(matched, part_col)) | set(incoming)
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in update_cols]).where(F.col(key).isNotNull())
    t_aff = target.where(F.col(part_col).isin(list(affected))) if affected else target.where(F.lit(False))
    joined = t_aff.join(s.withColumn("_hit", F.lit(True)), key, "left")
    updated = joined.select(*[
        F.when(F.col("_hit"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
        for c in cols])
    inserts = source.join(matched.select(key).distinct(), key, "left_anti").select(*cols)
    new_rows = updated.unionByName(inserts)
    try:
        rewrite_partitions(new_rows, table, [(p,) for p in sorted(affected)])
    finally:
        matched.unpersist()
    return {"affected_partitions": len(affected)}


def read_shards(spark: SparkSession, db: str, prefix: str, suffixes: list[str] | None = None,
                suffix_col: str = "table_suffix") -> DataFrame:
    """Read every table ``prefix*`` of ``db`` as one, with the name suffix as a column.

    Choosing ``suffixes`` prunes whole tables before the union is built.
    """
    names = sorted(t.name for t in spark.catalog.listTables(db) if t.name.startswith(prefix))
    if suffixes is not None:
        wanted = {str(s) for s in suffixes}
        names = [n for n in names if n[len(prefix):] in wanted]
    if not names:
        raise ValueError(f"no table in {db} starts with {prefix}")
    frames = [read_table(spark, f"`{db}`.`{n}`").select(F.lit(n[len(prefix):]).alias(suffix_col), "*")
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
