"""Column helpers: native Spark expressions for names, codes, dates, times and points."""

from strata.functions.columns import (
    clamp_date,
    code_digits,
    code_letters,
    combine_ts,
    file_date,
    full_name,
    geo_point,
    in_year,
    parse_date,
    random_key,
    year_of,
    year_of_birth,
)
from strata.functions.keys import dense_keys

__all__ = [
    "clamp_date", "code_digits", "code_letters", "combine_ts", "file_date", "full_name",
    "geo_point", "in_year", "parse_date", "random_key", "year_of", "year_of_birth", "dense_keys",
]
