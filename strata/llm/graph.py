"""Connected components of a distributed graph, given or found in buckets of candidates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

BAND_BITS = 6  # the low bits of a bucket's number hold its band


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); a component is its smallest node.

    In turn, every node's larger neighbours and then its smaller ones are linked to
    the smallest of them, until only stars are left.  The number of edges never
    grows, and no neighbourhood is gathered in one place.
    """
    def smallest(of: DataFrame) -> DataFrame:
        return of.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    def state(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 30))).first())

    # u is the larger end of each edge.
    links = checkpointed(edges.where("a <> b")
                         .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = state(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(both.join(smallest(both), "u").where("v < u AND v = m").select("u", "v"))
                 .distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).distinct())
        links = checkpointed(small)
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def link_buckets(signatures: DataFrame, confirm: Callable[[DataFrame], DataFrame],
                 traits: Callable[[DataFrame], DataFrame] | None = None,
                 possible: Callable[[Column, Column, Column], Column] | None = None) -> DataFrame:
    """(node, component) of the graph whose links are the confirmed pairs of all buckets.

    ``signatures`` has (id, bands), the bucket of each band; ``confirm`` returns those
    of the pairs (a, b) that are links.  No bucket gives all its pairs.  First each
    member is compared with the smallest, which joins most of a bucket into one
    component.  Members that are still apart are compared with another one, chosen at
    random in each bucket.  Then only the pairs across components are left, and all
    of them are compared, so no link that matters is lost.  ``traits`` gives (id, traits)
    of some ids, and ``possible`` tells from two of them and the number of a shared band
    whether the pair is worth a comparison there; the last step asks it inside the join,
    so that hopeless and repeated pairs are never written.
    """
    # One shuffle serves both the count and the join.
    members = signatures.select("id", F.posexplode("bands").alias("band", "bucket")).select(
        "id", F.shiftleft(F.xxhash64("bucket"), BAND_BITS).bitwiseOR(F.col("band")).alias("bucket")).repartition("bucket")
    shared = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last")
    members = checkpointed(members.join(shared.drop("last"), "bucket"))
    pairs = checkpointed(members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    links = confirm(pairs)
    across = lambda apart: _across_components(apart, traits, possible)
    for choose in (_with_random_member, across):
        apart = _apart(members, connected_components(links))
        more = checkpointed(choose(apart).distinct().join(pairs, ["a", "b"], "left_anti"))
        pairs, links = pairs.union(more), links.union(confirm(more))
    return connected_components(links)


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """(bucket, id, component, main) of buckets that hold several components; main is the largest."""
    placed = (members.join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"),
                                           F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    return checkpointed(placed.join(largest, "bucket"))


def _pair(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _with_random_member(apart: DataFrame) -> DataFrame:
    """Pairs of each member and one of its bucket, if they lie in different components."""
    chosen = apart.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("bucket", "id").alias("order"), "id", "component")).alias("c"))
    return (apart.join(chosen, "bucket").where("component <> c.component")
            .select(*_pair("id", "c.id")))


def _across_components(apart: DataFrame, traits: Callable[[DataFrame], DataFrame] | None,
                       possible: Callable[[Column, Column, Column], Column] | None) -> DataFrame:
    """All pairs of a bucket that lie in different components and may be links.

    Each has an end outside the bucket's largest component, so only those members
    are joined with the bucket.
    """
    condition = F.expr("own <> component AND (component = main OR o < id)")
    if traits:
        known = checkpointed(traits(apart.select("id").distinct()))
        apart = apart.join(known, "id")
        condition &= possible(F.col("own_traits"), F.col("traits"),
                              F.col("bucket").bitwiseAND((1 << BAND_BITS) - 1))
    outside = apart.where("component <> main").select(
        F.col("bucket").alias("at"), F.col("id").alias("o"), F.col("component").alias("own"),
        *([F.col("traits").alias("own_traits")] if traits else []))
    return outside.join(apart, (F.col("at") == F.col("bucket")) & condition).select(*_pair("o", "id"))
