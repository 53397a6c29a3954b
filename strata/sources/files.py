"""Landing files: listing, business dates, CSV and JSON reads, external tables.

Listing uses the Hadoop file system API on the driver and touches metadata
only.  Every read of row data is a Spark scan, so it is split across tasks.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the landing files: comma separated, double quotes, inner quotes
# doubled, an empty field is NULL, blanks kept as they are.
CSV_READ = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "multiLine": "false"}
# Folders are read with every file below them, at any depth.
FOLDER_READ = {"recursiveFileLookup": "true"}
CSV_WRITE = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"}

_DATE_TAIL = re.compile(r"(\d{8})$")


class BadFileName(ValueError):
    """A landing file name does not end in a valid yyyyMMdd business date."""


@dataclass(frozen=True)
class LandingFile:
    path: str
    name: str
    size: int

    @property
    def business_date(self) -> dt.date | None:
        return name_date(self.path)


def name_date(path: str) -> dt.date | None:
    """Business date from the last eight characters of a path, strictly yyyyMMdd."""
    tail = path[-8:]
    if len(tail) != 8 or not tail.isdigit():
        return None
    try:
        return dt.datetime.strptime(tail, "%Y%m%d").date()
    except ValueError:
        return None


def require_name_date(path: str) -> dt.date:
    d = name_date(path)
    if d is None:
        raise BadFileName(f"file name does not end in a yyyyMMdd date: {path}")
    return d


def list_files(spark: SparkSession, root: str) -> list[LandingFile]:
    """All data files below ``root`` (recursive), skipping hidden and marker files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        name = p.getName()
        rel = p.toString()
        if name.startswith(("_", ".")) or "/_" in rel[len(root):] or name.endswith(".crc"):
            continue
        out.append(LandingFile(rel, name, st.getLen()))
    return sorted(out, key=lambda f: f.path)


def relative_path(path: Column, root: str | None) -> Column:
    """File path relative to a landing root (the path itself without a root)."""
    if not root:
        return path
    bare = re.sub(r"^file:", "", root.rstrip("/") + "/")
    # Prefix tests only: this runs for every row, and a pattern match costs a third as much as parsing the row.
    below = [F.when(path.startswith(start), F.substring(path, len(start) + 1, 1 << 30)) for start in (f"file:{bare}", bare)]
    return F.coalesce(*below, path)


def source_file(root: str | None = None) -> Column:
    """The path of the file a row was read from (relative to ``root`` if given)."""
    return relative_path(F.col("_metadata.file_path"), root)


def read_csv(spark: SparkSession, paths: list[str] | str, schema: T.StructType | str | None = None,
             header: bool = False, mode: str = "FAILFAST", **options) -> DataFrame:
    """CSV read in the landing dialect.  FAILFAST turns a line that does not fit
    the schema into a job failure."""
    reader = spark.read.options(**CSV_READ, **FOLDER_READ).option("header", str(header).lower()).option("mode", mode)
    reader = reader.options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths if isinstance(paths, list) else [paths])


def infer_csv_schema(spark: SparkSession, paths: list[str] | str, type_hints: dict | None = None,
                     sampling_ratio: float = 1.0) -> T.StructType:
    """Names from the header, types inferred; integers widened to bigint.

    ``type_hints`` pins columns whose text must not be reinterpreted (a time
    of day would otherwise become a timestamp on today's date).
    """
    inferred = read_csv(spark, paths, header=True, mode="PERMISSIVE", inferSchema="true",
                        samplingRatio=sampling_ratio).schema
    hints = {k: (T._parse_datatype_string(v) if isinstance(v, str) else v) for k, v in (type_hints or {}).items()}
    fields = []
    for f in inferred.fields:
        t = hints.get(f.name, f.dataType)
        if isinstance(t, (T.IntegerType, T.ShortType, T.ByteType)):
            t = T.LongType()
        fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


def read_json(spark: SparkSession, paths: list[str] | str, schema: T.StructType | None = None,
              mode: str = "FAILFAST") -> DataFrame:
    """JSON Lines read (one document per line); the schema is inferred unless given."""
    reader = spark.read.options(**FOLDER_READ).option("mode", mode).option("multiLine", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths if isinstance(paths, list) else [paths])


def path_glob(paths: list[str]) -> str:
    """One Hadoop glob naming exactly ``paths``: their common folder, then ``{a,b,...}``."""
    if len(paths) == 1:
        return paths[0]
    parts = [p.split("/") for p in paths]
    common = []
    for level in zip(*parts):
        if len(set(level)) != 1:
            break
        common.append(level[0])
    common = common[:min(len(p) for p in parts) - 1]
    base = "/".join(common)
    rest = ["/".join(p[len(common):]) for p in parts]
    return base + "/{" + ",".join(rest) + "}"


def register_external(spark: SparkSession, table: str, paths: list[str], schema: str,
                      header: bool = True) -> str:
    """Point a named table at files chosen at run time, without copying them.

    The definition is dropped and created again on every call, so the name
    always refers to the files of the current call.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    opts = dict(CSV_READ, header=str(header).lower())
    opt_sql = ", ".join(f"'{k}' '{v}'" if v != '"' else f"'{k}' '\\\"'" for k, v in opts.items())
    location = path_glob(paths).replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING csv OPTIONS ({opt_sql}) LOCATION '{location}'")
    return table
