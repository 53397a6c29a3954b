"""strata: batch ingestion and curation of retail landing data on Spark.

Files land in a raw layer (declared or inferred schemas, bounded bad rows),
are cleaned into a curated layer (deduplication, flattening, null defaults,
derived keys, dates and points) and are published as partitioned, clustered
or year-sharded Parquet tables through full refreshes, rerunnable partition
loads, dated snapshots and upserts.  Everything is expressed with the
DataFrame and Spark SQL APIs so that Catalyst plans the work.
"""

from strata.context import Run

__all__ = ["Run"]
