"""Small driver-side result rows as a DataFrame built from SQL ``VALUES``.

Reports, audit rows and run records are a handful of rows.  Building them as
a literal relation keeps them inside the JVM: no Python RDD, so no Python
worker is started to read them.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMP'{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, float):
        return f"double('{v!r}')"  # also NaN and infinities
    if isinstance(v, (int, decimal.Decimal)):
        return repr(v) if not isinstance(v, decimal.Decimal) else str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def rows_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A DataFrame of ``rows`` with the schema ``ddl`` (timestamps taken as UTC)."""
    schema = T._parse_datatype_string(ddl)
    names = [f.name for f in schema.fields]
    casts = ", ".join(f"CAST(`c{i}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                      for i, f in enumerate(schema.fields))
    aliases = ", ".join(f"c{i}" for i in range(len(names)))
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        return spark.sql(f"SELECT {nulls} WHERE false")
    values = ", ".join("(" + ", ".join(_literal(v) for v in r) + ")" for r in rows)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({aliases})")
