"""Dated customer extract files: validation and bad-line-limited typed reads.

A data line is malformed when it does not split into exactly five fields
after CSV quoting, or when a non-empty custno or age field is not a whole
number that fits 64 bits.  The same rules run on raw lines (file checks,
quarantine) and on files through the CSV reader (loads), both inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import file_date
from strata.sources.files import CSV_READ, read_csv, register_external, source_file

CUSTOMER_SCHEMA = "custno bigint, firstname string, lastname string, age bigint, profession string"
CUSTOMER_FIELDS = ["custno", "firstname", "lastname", "age", "profession"]
EXTRACT_HEADER = "custno,firstname,lastname,age,profession"
MAX_BAD_LINES = 2

_TEXT_SCHEMA = ", ".join(f"{c} string" for c in CUSTOMER_FIELDS) + ", _corrupt string"


class TooManyBadLines(ValueError):
    """A file holds more malformed lines than the limit allows."""


def _whole_number(field: Column) -> Column:
    """True for NULL or a whole number fitting a bigint, no blanks around it."""
    return field.isNull() | (field.rlike("^[+-]?[0-9]+$") & field.try_cast("bigint").isNotNull())


def line_fields(line: Column) -> Column:
    """Parse one extract line into five text fields plus a field-count error flag."""
    return F.from_csv(line, F.lit(_TEXT_SCHEMA), {
        **{k: v for k, v in CSV_READ.items() if k != "multiLine"},
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a good line) to (file_name, line_no, line) data lines."""
    p = line_fields(F.col("line"))
    reason = (F.when(p["_corrupt"].isNotNull(), F.lit("field_count"))
              .when(~_whole_number(p["custno"]), F.lit("custno"))
              .when(~_whole_number(p["age"]), F.lit("age")))
    return lines.withColumn("reason", reason)


def file_checks(lines: DataFrame, max_bad: int = MAX_BAD_LINES) -> DataFrame:
    """One row per file: business date, header check, line counts, acceptance.

    A business date is accepted only when every file sharing it is accepted.
    """
    classified = classify_lines(lines)
    per_file = classified.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(EXTRACT_HEADER))).alias("_hdr"),
        F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"),
        F.count(F.when((F.col("line_no") > 1) & F.col("reason").isNotNull(), 1)).alias("bad_lines"))
    per_file = per_file.select(
        "file_name", file_date(F.col("file_name")).alias("business_date"),
        F.coalesce(F.col("_hdr"), F.lit(False)).alias("header_ok"),
        F.col("data_lines").cast("bigint"), F.col("bad_lines").cast("bigint"))
    per_file = per_file.withColumn(
        "accepted", F.col("business_date").isNotNull() & F.col("header_ok") & (F.col("bad_lines") <= max_bad))
    by_date = per_file.where(F.col("business_date").isNotNull()).groupBy("business_date") \
        .agg(F.bool_and("accepted").alias("date_accepted"))
    return (per_file.join(by_date, "business_date", "left")
            .select("file_name", "business_date", "header_ok", "data_lines", "bad_lines", "accepted",
                    F.coalesce(F.col("date_accepted"), F.lit(False)).alias("date_accepted")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed data line with the first reason that applies."""
    return (classify_lines(lines.where(F.col("line_no") > 1)).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def read_extract_files(spark: SparkSession, paths: list[str], landing_root: str | None = None,
                       table: str | None = None, max_bad: int = MAX_BAD_LINES,
                       stage_fn=None) -> DataFrame:
    """Typed rows of extract files, header skipped, at most ``max_bad`` bad lines per file.

    When ``table`` is given the files are first registered under that name as
    an external CSV table.  Parsing happens once: all columns plus the corrupt
    record marker are staged, the bad lines are counted per file from the
    stage, and a file over the limit raises :class:`TooManyBadLines`.
    Returns the good rows with ``file_name``.
    """
    if table is not None:
        register_external(spark, table, paths, CUSTOMER_SCHEMA, header=True)
    raw = read_csv(spark, paths, schema=CUSTOMER_SCHEMA + ", _corrupt_record string", header=True,
                   mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record")
    parsed = raw.select(source_file(landing_root).alias("file_name"), *CUSTOMER_FIELDS,
                        F.col("_corrupt_record").isNotNull().alias("_bad"))
    staged = stage_fn(parsed) if stage_fn is not None else parsed.cache()
    over = (staged.where("_bad").groupBy("file_name").count().where(F.col("count") > max_bad)
            .orderBy("file_name").collect())
    if over:
        detail = ", ".join(f"{r['file_name']} ({r['count']} bad lines)" for r in over)
        raise TooManyBadLines(f"more than {max_bad} malformed lines: {detail}")
    return staged.where(~F.col("_bad")).drop("_bad")


def repeated_customers(lines: DataFrame) -> DataFrame:
    """Customers sent two or more times within one business date's good lines.

    One row per (business_date, custno): rows is the number of good lines with
    that custno across the date's files, files the number of files they came
    from, identical whether all those lines carry the same five fields.  These
    are the keys that make an upsert of the date fail once the customer exists.
    """
    good = classify_lines(lines.where(F.col("line_no") > 1)).where(F.col("reason").isNull())
    p = line_fields(F.col("line"))
    parsed = good.select("file_name", file_date(F.col("file_name")).alias("business_date"),
                         p["custno"].cast("bigint").alias("custno"),
                         F.struct(*[p[f].cast("bigint") if f == "age" else p[f] for f in CUSTOMER_FIELDS
                                    if f != "custno"]).alias("fields"))
    parsed = parsed.where(F.col("business_date").isNotNull() & F.col("custno").isNotNull())
    return (parsed.groupBy("business_date", "custno").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_name").alias("files"),
        (F.min("fields") == F.max("fields")).alias("identical"))
        .where("rows >= 2")
        .select("business_date", "custno", F.col("rows").cast("bigint"), F.col("files").cast("bigint"), "identical"))
