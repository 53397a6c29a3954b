"""Profile of landing data: missing values, spellings and ranges of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from strata.context import shuffle_tasks
from strata.operators.local import rows_frame
from strata.operators.tables import write_parallelism

COUNTS = ("rows", "nulls", "distinct_values")


def column_profile(df: DataFrame, table_name: str, prefix: str = "") -> DataFrame:
    """One row per column of ``df``: counts, and spellings of texts or the range of numbers.

    The table is read once.  Its values are counted as (column, value) pairs, which are
    added up in each task before they are shuffled, so neither a frequent value nor a
    column of unique values ends in one task.  Spellings are counted from the distinct
    values, and each column's row from the distinct spellings.
    """
    kinds = {f.name: "text" if isinstance(f.dataType, StringType) else
             "number" if isinstance(f.dataType, NumericType) else "other" for f in df.schema}

    def cell(name: str):
        # Adding zero makes -0 and 0 one value.
        value = df[name] + F.lit(0) if isinstance(df.schema[name].dataType, (FloatType, DoubleType)) else df[name]
        number = value.cast("double") if kinds[name] == "number" else F.lit(None).cast("double")
        return F.struct(F.lit(prefix + name).alias("column_name"), F.lit(kinds[name]).alias("kind"),
                        value.cast("string").alias("value"), number.alias("number"))

    values = (df.select(F.inline(F.array(*[cell(c) for c in df.columns])))
              .groupBy("column_name", "kind", "value").agg(F.count("*").alias("rows"), F.max("number").alias("number")))
    spelling = F.when(F.col("kind") == "text", F.lower(F.trim("value"))).otherwise(F.col("value"))
    spellings = (values.groupBy("column_name", "kind", spelling.alias("spelling"))
                 .agg(F.sum("rows").alias("rows"), F.count("value").alias("distinct_values"),
                      F.max(F.char_length("value")).alias("max_length"),
                      F.min("number").alias("lowest"), F.max("number").alias("highest")))
    found = spellings.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("spelling").isNull(), F.col("rows"))).alias("nulls"),
        F.sum("distinct_values").alias("distinct_values"), F.count("spelling").alias("spellings"),
        F.sum(F.when(F.col("spelling") == "", F.col("rows"))).alias("blanks"),
        F.max("max_length").cast("long").alias("max_length"), F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"))
    # An empty table has columns too.
    columns = rows_frame(df.sparkSession, [(table_name, prefix + c, k) for c, k in kinds.items()],
                         "table_name string, column_name string, kind string")
    of_text = lambda c: F.when(F.col("kind") == "text", c)
    return columns.join(found, "column_name", "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
        *[of_text(F.coalesce(c, F.lit(0))).alias(c) for c in ("spellings", "blanks")],
        of_text(F.col("max_length")).alias("max_length"), "lowest", "highest")


def landing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of all ``tables``; arrays of structs are profiled by the fields of their elements.

    The profile is computed at once, with as many tasks as the tables' size asks for: a task
    holds its share of all different values.
    """
    parts = []
    for name, df in tables.items():
        nested = [f.name for f in df.schema if f.dataType.simpleString().startswith("array<struct<")]
        parts.append(column_profile(df.drop(*nested), name))
        parts += [column_profile(df.select(F.explode(c).alias("element")).select("element.*"), name, f"{c}.")
                  for c in nested]
    found = reduce(DataFrame.unionByName, parts)
    spark = found.sparkSession
    with shuffle_tasks(spark, write_parallelism(spark, found)):
        rows = found.collect()  # one for each column
    return rows_frame(spark, [tuple(r) for r in rows], ", ".join(f"{c} {t}" for c, t in found.dtypes))
