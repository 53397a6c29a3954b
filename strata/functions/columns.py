"""Scalar column expressions.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
that they stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-bit mask that turns a 64-bit hash into a non-negative key.
_NON_NEGATIVE = 0x7FFFFFFFFFFFFFFF


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def full_name(first: str | Column, last: str | Column, sep: str = " ") -> Column:
    """``first`` + ``sep`` + ``last``; NULL when either part is NULL (plain ``concat``)."""
    return F.concat(_col(first), F.lit(sep), _col(last))


def code_digits(code: str | Column, strict: bool = True) -> Column:
    """All digits of a product code, in order, read as a bigint ('4B2A' gives 42).

    NULL stays NULL.  A code with no digit cannot be read: strict mode raises
    (ANSI cast), otherwise the result is NULL.
    """
    digits = F.regexp_replace(_col(code), "[^0-9]", "")
    if strict:
        return digits.cast("bigint")
    return digits.try_cast("bigint")


def code_letters(code: str | Column, default: str = "na") -> Column:
    """Lower-cased ASCII letters of a code ('4B2A' gives 'ba'); ``default`` if none or NULL."""
    letters = F.regexp_replace(F.lower(_col(code)), "[^a-z]", "")
    return F.coalesce(F.nullif(letters, F.lit("")), F.lit(default))


def parse_date(text: str | Column, pattern: str = "M-d-yyyy", strict: bool = True) -> Column:
    """Parse a date string.  ``M-d-yyyy`` reads padded and unpadded month-day-year.

    NULL stays NULL; other unreadable text raises in strict mode, else gives NULL.
    """
    if strict:
        return F.to_date(_col(text), pattern)
    return F.try_to_date(_col(text), pattern)


def file_date(path: str | Column) -> Column:
    """Business date from the last eight characters of a file name, strictly yyyyMMdd.

    NULL when those characters are not a real calendar day in that exact form.
    """
    tail = F.substring(_col(path), -8, 8)
    shaped = tail.rlike("^[0-9]{8}$")
    parsed = F.try_to_date(tail, "yyyyMMdd")
    # Round-trip check rejects lenient parses such as a 31st of a 30-day month.
    exact = F.date_format(parsed, "yyyyMMdd") == tail
    return F.when(shaped & exact, parsed)


def year_of(d: str | Column) -> Column:
    """Calendar year as bigint."""
    return F.year(_col(d)).cast("bigint")


def in_year(d: str | Column, year: int) -> Column:
    """Half-open date range for one calendar year, so Parquet can push it down."""
    return (_col(d) >= F.lit(dt.date(year, 1, 1))) & (_col(d) < F.lit(dt.date(year + 1, 1, 1)))


def year_of_birth(age: str | Column, as_of: dt.date | Column) -> Column:
    """Year of ``as_of`` minus 12 x age months; NULL for a NULL age."""
    months = (_col(age) * F.lit(-12)).cast("int")
    return F.year(F.add_months(_date(as_of), months)).cast("bigint")


def combine_ts(d: str | Column, time_of_day: str | Column) -> Column:
    """Timestamp from a date and an ``HH:mm:ss`` time of day; NULL if either is NULL."""
    text = F.concat(_col(d).cast("string"), F.lit(" "), _col(time_of_day))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss")


def clamp_date(d: str | Column, as_of: dt.date | Column) -> Column:
    """Replace a date after ``as_of`` with ``as_of``; NULL stays NULL."""
    limit = _date(as_of)
    return F.when(_col(d) > limit, limit).otherwise(_col(d))


def geo_point(lon: str | Column, lat: str | Column) -> Column:
    """Point struct<lon, lat>.  NULL if either is NULL; latitude outside +-90 raises;
    longitude is wrapped into [-180, 180]."""
    lon_c, lat_c = _col(lon).cast("double"), _col(lat).cast("double")
    wrapped = F.when((lon_c >= -180.0) & (lon_c <= 180.0), lon_c) \
        .otherwise(F.pmod(lon_c + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))
    checked_lat = F.when(F.abs(lat_c) <= 90.0, lat_c).otherwise(
        F.raise_error(F.concat(F.lit("latitude out of range: "), lat_c.cast("string"))).cast("double"))
    point = F.struct(wrapped.alias("lon"), checked_lat.alias("lat"))
    return F.when(lon_c.isNotNull() & lat_c.isNotNull(), point)


def random_key() -> Column:
    """A non-negative 63-bit key hashed from a fresh UUID (differs on every evaluation).

    Stage the result before using it twice.  Unique only with high probability;
    prefer :func:`strata.functions.dense_keys` where uniqueness must be certain.
    """
    return F.xxhash64(F.expr("uuid()")).bitwiseAND(F.lit(_NON_NEGATIVE))
