"""Run context: one load time, the namespaces, table locations and scratch space.

A run pins a single ``load_ts`` (UTC) that every block of a job stamps on its
rows, so that all tables written by one run agree.  Tables live under a
location on the cluster's shared file system; staged intermediate results go
to the folder named by ``spark.checkpoint.dir`` (falling back to the session's
warehouse directory), never to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Load time of the sample daily curation run (2023-09-10 10:23:10 UTC).
SAMPLE_LOAD_TS = dt.datetime(2023, 9, 10, 10, 23, 10, tzinfo=UTC)

# Partitions of a staged frame that a task writes side by side; each holds a Parquet row group in memory.
STAGED_PARTITIONS = 8


def utc(ts: dt.datetime | str) -> dt.datetime:
    """Return ``ts`` as an aware UTC datetime (naive values are taken as UTC)."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def configure_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on: UTC clock, ANSI casts, AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``most`` partitions open at once.

    Otherwise a task first sorts all its rows by partition, which takes memory for all of
    them.  A task that meets more partitions sorts only the rows that are left.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Run the jobs inside with exactly ``tasks`` tasks after each shuffle.

    For aggregations with about as many groups as rows, whose memory follows a task's share.
    """
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for staged results: ``spark.checkpoint.dir`` or the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ts_literal(ts: dt.datetime) -> str:
    """SQL literal for an aware UTC timestamp."""
    return "TIMESTAMP'" + utc(ts).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00'"


def date_literal(d: dt.date) -> str:
    return "DATE'" + d.isoformat() + "'"


@dataclass
class Run:
    """One execution of a job: session, pinned load time and where tables go.

    ``raw_db`` and ``curated_db`` are catalog namespaces created with an
    explicit location under ``location``.  ``stage`` writes a DataFrame once to
    the run's scratch folder and reads it back, which fixes non-deterministic
    columns (random keys) for every consumer and cuts the lineage so that a
    lost executor only recomputes from the staged files.
    """

    spark: SparkSession
    load_ts: dt.datetime = SAMPLE_LOAD_TS
    location: str | None = None
    raw_db: str = "rawds"
    curated_db: str = "curatedds"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    audit_table: str | None = None

    def __post_init__(self) -> None:
        self.load_ts = utc(self.load_ts)
        configure_session(self.spark)
        if self.location is None:
            self.location = f"{scratch_root(self.spark)}/strata/{self.run_id}"
        self.location = self.location.rstrip("/")

    @classmethod
    def isolated(cls, spark: SparkSession, load_ts: dt.datetime | str = SAMPLE_LOAD_TS,
                 **kwargs) -> "Run":
        """A run with its own namespaces, so that runs in one session never meet."""
        run_id = uuid.uuid4().hex[:12]
        return cls(spark, load_ts=utc(load_ts), raw_db=f"rawds_{run_id}",
                   curated_db=f"curatedds_{run_id}", run_id=run_id, **kwargs)

    @property
    def as_of(self) -> dt.date:
        """The run's business day: the UTC date of ``load_ts``."""
        return self.load_ts.date()

    def with_load_ts(self, load_ts: dt.datetime | str) -> "Run":
        """Same tables and namespaces, another load time (a later daily run)."""
        return Run(self.spark, load_ts=utc(load_ts), location=self.location,
                   raw_db=self.raw_db, curated_db=self.curated_db,
                   run_id=uuid.uuid4().hex[:12], audit_table=self.audit_table)

    # -- literals ---------------------------------------------------------
    def load_ts_col(self):
        return F.lit(self.load_ts).cast("timestamp")

    def as_of_col(self):
        return F.lit(self.as_of)

    # -- locations --------------------------------------------------------
    def db_location(self, db: str) -> str:
        return f"{self.location}/{db}.db"

    def ensure_namespace(self, db: str) -> str:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.db_location(db)}'")
        return db

    def raw(self, table: str) -> str:
        self.ensure_namespace(self.raw_db)
        return f"`{self.raw_db}`.`{table}`"

    def curated(self, table: str) -> str:
        self.ensure_namespace(self.curated_db)
        return f"`{self.curated_db}`.`{table}`"

    def scratch(self, name: str) -> str:
        return f"{self.location}/_scratch/{self.run_id}/{name}"

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Materialise ``df`` once as Parquet in scratch space and read it back."""
        path = f"{self.scratch(name)}/{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with open_partitions(df.sparkSession, STAGED_PARTITIONS):
            writer.parquet(path)
        # The written schema is given back on read, so partition values such as
        # years are not re-inferred as numbers.
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def cleanup(self) -> None:
        """Remove this run's own scratch folder once nothing reads its staged frames."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.location}/_scratch/{self.run_id}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)

    # -- audit ------------------------------------------------------------
    def log_write(self, table_name: str, layer: str, rows: int, mode: str) -> None:
        """Append one audit row for a finished table write (no-op without a log table)."""
        if self.audit_table is None:
            return
        from strata.operators.audit import append_audit
        append_audit(self, table_name, layer, rows, mode)
