"""Dated customer extracts: history snapshots, current-state upserts and replays.

History (``cust_part_curated``) keeps one partition per business date, each
replaced wholesale when its date is loaded again.  Current state
(``cust_part_curated_merge``) is upserted on ``custno``; the partition column
``datadt`` is the date of the last applied row, so an update moves a row
between partitions and only the partitions involved are rewritten.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.context import Run
from strata.functions import file_date, full_name
from strata.operators.tables import TableSpec, ensure_table, reload, replace_partition, rewrite_partitions, upsert
from strata.operators.transforms import partition_counts
from strata.sources.extract import CUSTOMER_FIELDS, CUSTOMER_SCHEMA, MAX_BAD_LINES, read_extract_files
from strata.sources.files import BadFileName, list_files, name_date, read_csv, require_name_date, source_file
from strata.operators.local import rows_frame

log = logging.getLogger(__name__)

_CUSTOMER_COLUMNS = (("custno", "bigint"), ("name", "string"), ("age", "bigint"), ("profession", "string"),
                     ("datadt", "date"))
HISTORY_SPEC = TableSpec("cust_part_curated", _CUSTOMER_COLUMNS, partition_by=("datadt",))
CURRENT_SPEC = TableSpec("cust_part_curated_merge", _CUSTOMER_COLUMNS, partition_by=("datadt",))
EXTERNAL_TABLE = "cust_ext"
UPDATE_COLUMNS = ["name", "age", "profession", "datadt"]


def shape_customers(rows: DataFrame, datadt, carry: tuple[str, ...] = ()) -> DataFrame:
    """custno, name (first, comma, last; NULL if either NULL), age, profession ('na'), datadt.

    ``carry`` names extra input columns kept at the end.
    """
    d = datadt if not isinstance(datadt, (dt.date, str)) else F.lit(datadt if isinstance(datadt, dt.date)
                                                                  else dt.date.fromisoformat(datadt))
    return rows.select("custno", full_name("firstname", "lastname", ",").alias("name"), "age",
                       F.coalesce(F.col("profession"), F.lit("na")).alias("profession"), d.alias("datadt"), *carry)


def business_date_of(paths: list[str]) -> dt.date:
    """The one business date named by ``paths``; raises before any write otherwise."""
    if not paths:
        raise BadFileName("no extract file given")
    dates = {require_name_date(p) for p in paths}
    if len(dates) != 1:
        raise BadFileName(f"files name several business dates: {sorted(dates)}")
    return dates.pop()


def expand(run: Run, path: str | list[str]) -> list[str]:
    """A list of files, a single file, or a folder (all files below it)."""
    if isinstance(path, list):
        return path
    return [f.path for f in list_files(run.spark, path)] or [path]


def read_date_rows(run: Run, paths: list[str], landing_root: str | None = None) -> tuple[dt.date, DataFrame]:
    """Business date and shaped, staged good rows of one date's files (bad-line limit applied)."""
    d = business_date_of(paths)
    good = read_extract_files(run.spark, paths, landing_root, table=run.raw(EXTERNAL_TABLE),
                              stage_fn=lambda df: run.stage(df, "extract_rows"))
    return d, shape_customers(good, d)


def customer_snapshot_load(run: Run, paths: list[str], landing_root: str | None = None,
                           rows: DataFrame | None = None, datadt: dt.date | None = None) -> DataFrame:
    """Replace partition ``datadt = D`` of the history table with the date's good rows.

    Returns rows per datadt of the history table after the load.
    """
    if rows is None:
        datadt, rows = read_date_rows(run, paths, landing_root)
    table = ensure_table(run.spark, run.curated(HISTORY_SPEC.name), HISTORY_SPEC)
    replace_partition(rows, table, {"datadt": datadt})
    run.log_write(HISTORY_SPEC.name, "curated", rows.count(), "replace_partition")
    return partition_counts(run.spark.table(table), "datadt")


def customer_current_merge(run: Run, paths: list[str], landing_root: str | None = None,
                           rows: DataFrame | None = None, datadt: dt.date | None = None) -> DataFrame:
    """Upsert one date's rows into ``cust_part_curated_merge`` on custno.

    Raises :class:`~strata.operators.tables.MergeConflict` (nothing written) when a target row is
    matched by two or more source rows.  Returns the table afterwards.
    """
    if rows is None:
        datadt, rows = read_date_rows(run, paths, landing_root)
    table = ensure_table(run.spark, run.curated(CURRENT_SPEC.name), CURRENT_SPEC)
    upsert(table, rows, "custno", "datadt", UPDATE_COLUMNS)
    run.log_write(CURRENT_SPEC.name, "curated", rows.count(), "merge")
    for r in partition_counts(run.spark.table(table), "datadt").collect():  # one row per partition
        log.info("current state holds %d rows of %s", r["rows"], r["datadt"])
    return run.spark.table(table)


def customer_incremental_run(run: Run, path: str | list[str], landing_root: str | None = None,
                             limit: int = 10) -> DataFrame:
    """One extract path: history load, then merge; count previews of both tables.

    The business date is taken from the path before anything is written.
    """
    paths = expand(run, path)
    business_date_of(paths)
    datadt, rows = read_date_rows(run, paths, landing_root)
    customer_snapshot_load(run, paths, rows=rows, datadt=datadt)
    customer_current_merge(run, paths, rows=rows, datadt=datadt)
    return count_previews(run, limit)


def count_previews(run: Run, limit: int | None = 10) -> DataFrame:
    """table_role (history/current), datadt, rows: the ``limit`` earliest dates per table."""
    spark = run.spark
    frames = []
    for role, spec in (("history", HISTORY_SPEC), ("current", CURRENT_SPEC)):
        table = run.curated(spec.name)
        if not spark.catalog.tableExists(table.replace("`", "")):
            continue
        frames.append(partition_counts(spark.table(table), "datadt", limit)
                      .select(F.lit(role).alias("table_role"), "datadt", F.col("rows").cast("bigint")))
    if not frames:
        return rows_frame(spark, [], "table_role string, datadt date, rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------- replays
@dataclass
class ReplayReport:
    """What a replay did: dates applied, dates or files rejected and why, conflicts."""

    applied: list = field(default_factory=list)
    rejected: list = field(default_factory=list)
    conflicts: DataFrame | None = None


def stage_all_extracts(run: Run, files: list[str], landing_root: str | None = None,
                       max_bad: int = MAX_BAD_LINES) -> tuple[DataFrame, ReplayReport]:
    """Parse every extract file once; shaped good rows of accepted dates, staged by datadt.

    A name without a date, or a date with a file over the bad-line limit, is
    rejected as a whole and reported.
    """
    report = ReplayReport()
    named = [p for p in files if name_date(p) is not None]
    for p in files:
        if name_date(p) is None:
            report.rejected.append((None, p, "file name has no yyyyMMdd date"))
    if not named:
        return rows_frame(run.spark, [], HISTORY_SPEC.ddl().replace("`", "")), report
    raw = read_csv(run.spark, named, schema=CUSTOMER_SCHEMA + ", _corrupt_record string", header=True,
                   mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record")
    parsed = raw.select(source_file(landing_root).alias("file_name"), *CUSTOMER_FIELDS,
                        F.col("_corrupt_record").isNotNull().alias("_bad"))
    parsed = parsed.withColumn("datadt", file_date(F.col("file_name")))
    staged = run.stage(parsed, "extract_all", partition_by=["datadt"])
    bad = staged.where("_bad").groupBy("datadt", "file_name").count().where(F.col("count") > max_bad).collect()
    bad_dates = sorted({r["datadt"] for r in bad})
    for r in sorted(bad, key=lambda r: (r["datadt"], r["file_name"])):
        report.rejected.append((r["datadt"], r["file_name"], f"{r['count']} malformed lines (limit {max_bad})"))
    good = staged.where(~F.col("_bad"))
    if bad_dates:
        good = good.where(~F.col("datadt").isin(bad_dates))
    # The fields as sent tell whether repeated rows of a customer are the same.
    shaped = shape_customers(good.withColumn("_sent", F.struct(*CUSTOMER_FIELDS)), F.col("datadt"), ("_sent",))
    report.applied = sorted({name_date(p) for p in named} - set(bad_dates))
    return shaped, report


def customer_snapshot_replay(run: Run, files: list[str], landing_root: str | None = None) -> tuple[DataFrame, ReplayReport]:
    """History of every accepted business date, each date its own partition.

    Dates are independent, so all of them are parsed in one pass and written
    with one dynamic partition overwrite; rerunning gives the same table.
    """
    shaped, report = stage_all_extracts(run, files, landing_root)
    table = ensure_table(run.spark, run.curated(HISTORY_SPEC.name), HISTORY_SPEC)
    rewrite_partitions(shaped.drop("_sent"), table, [(d,) for d in report.applied])
    for r in report.rejected:
        log.warning("rejected %s %s: %s", r[0], r[1], r[2])
    return run.spark.table(table), report


def rows_per_date(rows: DataFrame) -> DataFrame:
    """custno, datadt, rows: how often each customer was sent on a date; identical: always the same fields."""
    return rows.where("custno IS NOT NULL").groupBy("custno", "datadt").agg(
        F.count("*").alias("rows"), F.min("_sent").eqNullSafe(F.max("_sent")).alias("identical"))


def conflict_free_dates(dates: list[dt.date], per_date: DataFrame) -> list[dt.date]:
    """The dates that merge without a conflict when all are merged in order.

    A date conflicts if a customer with several rows on it is already in the target,
    that is, was sent on an earlier date that was merged.  Only pairs of such dates
    reach the driver.
    """
    earlier = per_date.select("custno", F.col("datadt").alias("before"))
    pairs = (per_date.where("rows > 1").join(earlier, "custno").where("before < datadt")
             .select("datadt", "before").distinct().collect())
    met: dict = {}
    for r in pairs:
        met.setdefault(r["datadt"], set()).add(r["before"])
    merged: list[dt.date] = []
    for d in sorted(dates):
        if met.get(d, set()).isdisjoint(merged):
            merged.append(d)
    return merged


def merged_state(rows: DataFrame, per_date: DataFrame) -> DataFrame:
    """What merging all of ``rows``, date by date, leaves of them.

    The first date of a customer inserts its rows, however many; each later date has
    one row, which replaces them all.  Rows without a customer number are always added.
    """
    sent = per_date.groupBy("custno").agg(F.min("datadt").alias("_first"), F.max("datadt").alias("datadt"),
                                          F.min_by("rows", "datadt").alias("_inserted"))
    copies = F.when(F.col("_first") == F.col("datadt"), 1).otherwise(F.col("_inserted"))
    last = rows.join(sent, ["custno", "datadt"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    columns = [c for c, _ in _CUSTOMER_COLUMNS]
    return last.select(columns).union(rows.where("custno IS NULL").select(columns))


def customer_merge_replay(run: Run, files: list[str], landing_root: str | None = None) -> tuple[DataFrame, ReplayReport]:
    """Current state after merging every accepted date in ascending order from empty.

    The result of merging date after date is worked out in one pass, and the table is
    written once.  A date with a merge conflict changes nothing and is reported with its
    conflicting keys: rows sent, rows in the target, and whether the sent rows are equal.
    """
    shaped, report = stage_all_extracts(run, files, landing_root)
    return _merge_dates(run, shaped, report), report


def _merge_dates(run: Run, shaped: DataFrame, report: ReplayReport) -> DataFrame:
    """Replace the current state with what merging ``report.applied`` in order gives; completes the report."""
    table = ensure_table(run.spark, run.curated(CURRENT_SPEC.name), CURRENT_SPEC)
    per_date = run.stage(rows_per_date(shaped), "rows_per_date")
    merged = conflict_free_dates(report.applied, per_date)
    skipped = sorted(set(report.applied) - set(merged))
    report.applied = merged
    report.rejected += [(d, None, "several rows of the date match one current row") for d in skipped]
    for d, file_name, reason in report.rejected:
        log.warning("skipped %s %s: %s", d, file_name or "", reason)
    done = per_date.where(F.col("datadt").isin(merged))
    reload(merged_state(shaped.where(F.col("datadt").isin(merged)), done), table)
    held = done.select("custno", F.col("datadt").alias("_before"), F.col("rows").alias("_held"))
    report.conflicts = (per_date.where("rows > 1").where(F.col("datadt").isin(skipped)).join(held, "custno")
                        .where("_before < datadt").groupBy("datadt", "custno", "rows", "identical")
                        .agg(F.min_by("_held", "_before").alias("target_rows"))
                        .select("datadt", "custno", "rows", "target_rows", "identical"))
    return run.spark.table(table)


def customer_redelivery(run: Run, files: list[str], landing_root: str | None = None) -> tuple[DataFrame, ReplayReport]:
    """Take in dates of which files were delivered again, as if these had been the first delivery.

    ``files`` are all files of these dates, each as it is now.  Their history partitions are
    replaced.  The current state is then worked out anew from the whole history, because a
    repaired date comes before later ones and may change whether those merge.  Both tables
    change as a whole; a job that stops between them is completed by running it again.
    """
    shaped, sent = stage_all_extracts(run, files, landing_root)
    history = ensure_table(run.spark, run.curated(HISTORY_SPEC.name), HISTORY_SPEC)
    rewrite_partitions(shaped.drop("_sent"), history, [(d,) for d in sent.applied])
    rows = run.spark.table(history)
    report = ReplayReport([r[0] for r in rows.select("datadt").distinct().collect()], sent.rejected)
    return _merge_dates(run, rows.withColumn("_sent", F.struct("name", "age", "profession")), report), report
