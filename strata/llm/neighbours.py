"""Nearest neighbours by inner product: a neighbour graph by NN-descent, then greedy search.

Equal vectors are one node.  Nodes get one more component that gives all the same length,
so that the largest inner product means the smallest angle.  A first graph links nodes that
lie in one small cell.  Then, round after round, the neighbours of every node are introduced to
each other, and each keeps the nearest it has met.  Queries walk the graph: they score the
neighbours of their best nodes until those have no better ones.

Edges, vectors and queries meet in Spark joins.  Nodes are dealt out to blocks of bounded size,
and each block is sent every vector that it needs once, however many of its nodes refer to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

DEGREE = 24          # neighbours kept of each node
CELL = 2048          # nodes compared with each other for the first graph
FIRST_ROUNDS = 2     # different divisions into cells
PIVOTS = 256         # vectors drawn to divide the others into cells
BLOCK = 8192         # nodes that a task treats together
SETTLED = 0.06       # descent ends when a round replaces a smaller share of all edges
BEAM = 256           # nodes that a query keeps while it searches
STEP = 128           # nodes that a query goes on from at a time

EDGES = "u long, v long, near float"


def _matrix(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _spread(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts))


def _nodes(vectors: DataFrame, k: int) -> DataFrame:
    """(id, v, members): each different vector once, with the smallest ids that have it, one more than ``k``."""
    order = Window.partitionBy("v").orderBy("id")
    first = vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    return first.groupBy("v").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("members"))


def _units(nodes: DataFrame, kind: type) -> DataFrame:
    """(id, g): the nodes' vectors, made equally long by one more component, in half precision."""
    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"length": np.linalg.norm(_matrix(batch["v"], kind).astype(float), axis=1)})

    longest = nodes.select("v").mapInPandas(lengths, "length double").agg(F.max("length")).first()[0]

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = _matrix(batch["v"], kind).astype(float) / longest
            rest = np.sqrt(np.maximum(1 - (v * v).sum(axis=1), 0))
            g = np.column_stack([v, rest]).astype(np.float16)
            yield pd.DataFrame({"id": batch["id"], "g": [row.tobytes() for row in g]})

    return nodes.select("id", "v").mapInPandas(units, "id long, g binary")


def _nearest(edges: DataFrame) -> DataFrame:
    """The DEGREE nearest neighbours of each node of edges (u, v, near, new); an edge is new if all its rows are."""
    order = Window.partitionBy("u").orderBy(F.desc("near"), "v")
    return (edges.groupBy("u", "v").agg(F.max("near").alias("near"), F.min("new").alias("new"))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= DEGREE).drop("n"))


def _cell_edges(units: DataFrame, n: int, seed: int) -> DataFrame:
    """Nearest neighbours of each node within its cell.

    A cell holds the nodes nearest to one of some nodes drawn at random.  Large cells are
    divided once more, at random.
    """
    share = min(1.0, 4 * min(PIVOTS, n / CELL + 1) / n)
    drawn = units.where(F.xxhash64("id", F.lit(seed)) % 1_000_000 < int(share * 1_000_000) + 1).limit(PIVOTS).collect()
    pivots = _matrix([r["g"] for r in drawn], np.float16).astype(np.float32)[:int(n / CELL) + 1] if drawn else None

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            g = _matrix(batch["g"], np.float16).astype(np.float32)
            yield batch.assign(cell=(g @ pivots.T).argmax(axis=1) if pivots is not None else 0)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        g, ids = _matrix(cell["g"], np.float16).astype(np.float32), cell["id"].to_numpy()
        near = g @ g.T
        np.fill_diagonal(near, -2)
        keep = min(DEGREE, len(ids) - 1)
        best = np.argpartition(-near, keep - 1, axis=1)[:, :keep] if keep else np.zeros((1, 0), int)
        return pd.DataFrame({"u": np.repeat(ids, keep), "v": ids[best].ravel(),
                             "near": np.take_along_axis(near, best, 1).ravel()})

    placed = units.mapInPandas(cells, "id long, g binary, cell long")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    return (placed.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("parts")))
            .groupBy("cell", "part").applyInPandas(compare, EDGES))


def _introduce(edges: DataFrame, units: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Edges between neighbours of a common node that are nearer than what either of them has.

    Edges count in both directions.  A node with very many neighbours introduces them in
    several groups, others each round.
    """
    both = edges.select(F.col("u").alias("at"), F.col("v").alias("x")).union(edges.select("v", "u")).distinct()
    degrees = both.groupBy("at").agg(F.ceil(F.count("*") / (3 * DEGREE)).alias("parts"))
    groups = (both.join(degrees, "at")
              .groupBy("at", F.pmod(F.xxhash64("x", F.lit(seed)), F.col("parts")).alias("part"))
              .agg(F.collect_list("x").alias("xs"))
              .select(F.pmod(F.xxhash64("at", "part"), F.lit(blocks)).alias("block"), "xs"))
    groups = checkpointed(groups)
    worst = edges.groupBy("u").agg(F.when(F.count("*") >= DEGREE, F.min("near")).otherwise(-2.0).alias("worst"))
    needed = (groups.select(F.col("block").alias("for_block"), F.explode("xs").alias("id")).distinct()
              .join(units.join(worst, F.col("id") == F.col("u")).drop("u"), "id"))

    def meet(groups: pd.DataFrame, needed: pd.DataFrame) -> pd.DataFrame:
        needed = needed.sort_values("id", ignore_index=True)
        ids, worst = needed["id"].to_numpy(), needed["worst"].to_numpy(np.float32)
        g = _matrix(needed["g"], np.float16)
        lists = [np.searchsorted(ids, xs) for xs in groups["xs"] if len(xs) > 1]
        lists.sort(key=len)
        found = []
        for i in range(0, len(lists), 64):
            some = lists[i:i + 64]
            at = np.full((len(some), len(some[-1])), -1)
            for row, own in zip(at, some):
                row[:len(own)] = own
            v = g[at].astype(np.float32)
            near = v @ v.transpose(0, 2, 1)
            better = (near > worst[at][:, :, None]) & (at >= 0)[:, None] & (at >= 0)[:, :, None]
            better &= at[:, :, None] != at[:, None]
            group, one, other = np.nonzero(better)
            found.append((at[group, one], at[group, other], near[group, one, other]))
        if not found:
            return pd.DataFrame({"u": [], "v": [], "near": []})
        u, v, near = map(np.concatenate, zip(*found))
        pairs, first = np.unique(u * len(ids) + v, return_index=True)
        u, v, near = u[first], v[first], near[first]
        order = np.lexsort((-near, u))
        u, v, near = u[order], v[order], near[order]
        keep = np.arange(len(u)) - np.searchsorted(u, u) < DEGREE
        return pd.DataFrame({"u": ids[u[keep]], "v": ids[v[keep]], "near": near[keep]})

    return groups.groupBy("block").cogroup(needed.groupBy("for_block")).applyInPandas(meet, EDGES)


def build_graph(units: DataFrame, n: int) -> DataFrame:
    """(u, v, near): the nearest neighbours of each node, as far as NN-descent finds them."""
    blocks = n // BLOCK + 1
    new = lambda edges, flag: edges.withColumn("new", F.lit(flag))
    first = _cell_edges(units, n, 0)
    for seed in range(1, FIRST_ROUNDS):
        first = first.union(_cell_edges(units, n, seed))
    edges = checkpointed(_nearest(new(first, 1)))
    for seed in count():
        met = _introduce(edges, units, blocks, seed)
        edges = checkpointed(_nearest(new(edges, 0).union(new(met, 1))))
        if (edges.agg(F.avg("new")).first()[0] or 0) < SETTLED:
            break
    return edges.select("u", "v", "near")


def _scores(pairs: DataFrame, nodes: DataFrame, blocks: int, kind: type) -> DataFrame:
    """(q, c, score): the inner products of pairs of nodes, in double precision.

    The vector of each ``q`` goes to the blocks of its candidates ``c``, once to each.
    """
    asked = (pairs.groupBy(_spread("c", blocks).alias("block"), "q").agg(F.collect_list("c").alias("cs"))
             .join(nodes.select(F.col("id").alias("q"), F.col("v").alias("qv")), "q"))
    held = nodes.select("id", "v", _spread("id", blocks).alias("block"))

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame({"q": [], "c": [], "score": []})
        held = held.sort_values("id", ignore_index=True)
        ids, v = held["id"].to_numpy(), _matrix(held["v"], kind)
        own = _matrix(asked["qv"], kind).astype(float)
        scores = [v[np.searchsorted(ids, cs)].astype(float) @ q for cs, q in zip(asked["cs"], own)]
        return pd.DataFrame({"q": np.repeat(asked["q"].to_numpy(), asked["cs"].map(len)),
                             "c": np.concatenate(asked["cs"].to_list()), "score": np.concatenate(scores)})

    return asked.groupBy("block").cogroup(held.groupBy("block")).applyInPandas(score, "q long, c long, score double")


def _walk(asked: DataFrame, edges: DataFrame, nodes: DataFrame, blocks: int, kind: type) -> DataFrame:
    """(q, c, score): the BEAM best nodes that each node of ``asked`` (q) reaches in the graph."""
    ways = checkpointed(edges.select("u", "v").union(edges.select("v", "u")).distinct())
    order = Window.partitionBy("q").orderBy(F.desc("score"), "c")
    start = _scores(asked.select("q", F.col("q").alias("c")), nodes, blocks, kind)
    beam = checkpointed(start.withColumn("seen", F.lit(False)))
    while True:
        waiting = Window.partitionBy("q", "seen").orderBy(F.desc("score"), "c")
        marked = beam.withColumn("next", ~F.col("seen") & (F.row_number().over(waiting) <= STEP))
        onward = marked.where("next").select("q", F.col("c").alias("u"))
        pairs = (onward.join(ways, "u").select("q", F.col("v").alias("c")).distinct()
                 .join(beam.select("q", "c"), ["q", "c"], "left_anti"))
        met = _scores(pairs, nodes, blocks, kind).withColumn("seen", F.lit(False))
        beam = checkpointed(marked.select("q", "c", "score", (F.col("seen") | F.col("next")).alias("seen")).union(met)
                            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= BEAM).drop("n"))
        if not beam.where("NOT seen").limit(1).count():
            return beam


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query, rank, id, score): the ``k`` vectors with the largest inner product for each query.

    Queries are the rows of ``vectors`` for which ``is_query`` is true; a query is no neighbour of
    its own.  Scores are exact, in double precision, and equal ones rank by id.  The search is
    approximate: it may miss a neighbour.  Rows without an id, vectors that are NULL, zero or
    hold a NULL or non-finite component, and those whose length isn't the most frequent one take
    no part.  Ids are whole numbers, one row each.
    """
    kind = np.float64 if "double" in vectors.schema[vector_col].dataType.simpleString() else np.float32
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asked")).where("id IS NOT NULL")
            .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists("v", lambda x: x != 0)))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("v") == (length["length"] if length else 0))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(v=[np.asarray(v, kind).tobytes() for v in batch["v"]])

    rows = checkpointed(rows.mapInPandas(encode, "id long, v binary, asked boolean"))
    nodes = checkpointed(_nodes(rows.select("id", "v"), k))
    n = nodes.count()
    blocks = n // BLOCK + 1
    queries = checkpointed(rows.where("asked").select(F.col("id").alias("query"), "v")
                           .join(nodes.select(F.col("id").alias("q"), "v"), "v").select("query", "q"))
    if n:
        edges = build_graph(checkpointed(_units(nodes, kind)), n)
        reached = _walk(queries.select("q").distinct(), edges, nodes, blocks, kind)
    else:
        reached = vectors.sparkSession.createDataFrame([], "q long, c long, score double")
    order = lambda key, own: Window.partitionBy(key).orderBy(F.desc("score"), own)
    best = reached.withColumn("n", F.row_number().over(order("q", "c"))).where(F.col("n") <= k + 1)
    near = (best.join(nodes.select(F.col("id").alias("c"), "members"), "c")
            .select("q", "score", F.explode("members").alias("id"))
            .withColumn("n", F.row_number().over(order("q", "id"))).where(F.col("n") <= k + 1))
    return (queries.join(near, "q").where("query <> id")
            .withColumn("rank", F.row_number().over(order("query", "id"))).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))
