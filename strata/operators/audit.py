"""Audit log: one timestamped row per finished table write.

Row counts come from the rows actually written (the staged frame that fed the
write), so the log states what each write added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from strata.operators.local import rows_frame

AUDIT_COLUMNS = "table_name string, layer string, rows_written bigint, mode string, logged_at timestamp"


def ensure_audit(run, name: str = "load_audit") -> str:
    table = run.curated(name)
    run.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({AUDIT_COLUMNS}) USING parquet")
    run.audit_table = table
    return table


def append_audit(run, table_name: str, layer: str, rows: int, mode: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    logged_at = max(now, run.load_ts)
    row = rows_frame(run.spark, [(table_name, layer, int(rows), mode, logged_at)], AUDIT_COLUMNS)
    row.write.insertInto(run.audit_table.replace("`", ""))


def read_audit(run) -> DataFrame:
    return run.spark.table(run.audit_table)
