"""Mix sources to target weights in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks of equal length.
The mix is a row of slots in shards of equal size.  The sources' slots are shuffled
like a deck of cards and dealt out to the shards, so that a shard's source counts are
a multinomial draw, given how many slots each source gets in all.  A source's slots,
counted through all shards, are mapped to its blocks by a pseudorandom permutation of
the block numbers, a new one for each pass, so that no block comes up again before all
others have.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD, checkpointed

MAX_PASSES = 3
ROUNDS = 24
RUN_SLOTS = 1 << 12      # slots made from one row
TASK_SLOTS = 1 << 20     # slots that one task handles, at most about
STRETCH_SLOTS = 1 << 8   # neighbouring slots of a shard that stay together when it is written
CHUNK_SHARDS = 1 << 10   # shards that are counted through in one window
# A word with the white space after it; the first also has what is before it.
SPACED_WORD = rf"(?:\A[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...],
                  max_passes: int = MAX_PASSES) -> dict[str | None, float]:
    """Words that the mix should take of each source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share the
    total size.  A target stops at ``max_passes`` times the source's size; what is
    over is shared again by weight among the others.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), set(names)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > max_passes * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(max_passes * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def permuted(index: Column, size: Column, key: Column, seed: int) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0..size-1 that ``key`` selects.

    In each round a number and its mirror image about a random centre change places
    if a random bit of the larger says so, which is a permutation for every size.
    """
    def step(x: Column, r: Column) -> Column:
        centre = F.pmod(F.xxhash64(F.lit(seed), key, r), size)
        mirrored = F.transform(F.array(F.pmod(centre - x, size)), lambda m: F.when(
            F.xxhash64(F.lit(seed + 1), key, r, F.greatest(x, m)) % 2 == 0, m).otherwise(x))
        return F.get(mirrored, F.lit(0))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, step)


@dataclass(frozen=True)
class Mix:
    documents: DataFrame  # id, source_key, size, source_size, target, first_word: place in the source
    pieces: DataFrame     # id, source_key, block, from_word, n_words: the documents' parts of each block
    slots: DataFrame      # shard, slot, source_key, block: the block that fills each slot of the mix

    def taken(self) -> DataFrame:
        """(id, taken): the words that the mix takes of each document, repeats counted."""
        times = self.slots.groupBy("source_key", "block").agg(F.count("*").alias("times"))
        return (self.pieces.join(times, ["source_key", "block"]).groupBy("id")
                .agg(F.sum(F.col("n_words") * F.col("times")).alias("taken")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), block_words: int = 64,
                shard_slots: int = 4096, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> Mix:
    """Choose which words of which documents a mix of the given weights takes, and where they go.

    NULL texts have no words and are never taken; NULL is a source of its own.  The
    same documents and seed give the same mix.
    """
    spark = docs.sparkSession
    rows = checkpointed(docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"),
                                    word_count(docs[text_col]).alias("size")))
    sizes = {r.source: r.n for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = share_targets(sizes, weights)
    blocks = {s: math.ceil(n / block_words) for s, n in sizes.items()}
    # A source's slots follow its number of passes, so a short last block does no harm.
    slots = {s: round(blocks[s] * targets[s] / n) if n else 0 for s, n in sizes.items()}
    starts = accumulate(slots.values(), initial=0)
    sources = spark.createDataFrame(
        [(s, i, n, targets[s], blocks[s], slots[s], start) for i, ((s, n), start) in enumerate(zip(sizes.items(), starts))],
        "source string, source_key int, source_size long, target double, blocks long, n_slots long, first_card long")

    keyed = (rows.alias("d").join(F.broadcast(sources).alias("s"), F.expr("d.source <=> s.source"))
             .select("id", "source_key", "size", "source_size", "target",
                     F.pmod(F.xxhash64("id"), F.lit(1 << 12)).alias("chunk")))
    documents = checkpointed(_with_start(keyed, "size", "id").drop("chunk").withColumnRenamed("start", "first_word"))
    pieces = (documents.where("size > 0")
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("first_word") / block_words),
                  F.floor((F.col("first_word") + F.col("size") - 1) / block_words))))
              .withColumn("from_word", F.greatest(F.col("block") * block_words - F.col("first_word"), F.lit(0)))
              .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("first_word"), F.col("size"))
                          - F.col("from_word"))
              .select("id", "source_key", "block", "from_word", "n_words"))
    return Mix(documents, pieces, _fill_slots(sources, sum(slots.values()), shard_slots, seed))


def _with_start(rows: DataFrame, size: str, order: str) -> DataFrame:
    """``rows`` with ``start``, the sum of ``size`` over all earlier rows of the same source.

    Rows are in order of ``chunk``, then ``order``.  Chunks are added up first, so that no
    source is ordered by one task.
    """
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("source_key", "chunk").agg(F.sum(size).alias("chunk_size"))
    chunks = chunks.select("source_key", "chunk", F.coalesce(F.sum("chunk_size").over(
        earlier(Window.partitionBy("source_key").orderBy("chunk"))), F.lit(0)).alias("chunk_start"))
    inside = F.coalesce(F.sum(size).over(earlier(Window.partitionBy("source_key", "chunk").orderBy(order))), F.lit(0))
    return (rows.withColumn("start", inside).join(chunks, ["source_key", "chunk"])
            .withColumn("start", F.col("start") + F.col("chunk_start")).drop("chunk_start"))


def _fill_slots(sources: DataFrame, total: int, shard_slots: int, seed: int) -> DataFrame:
    """(shard, slot, source_key, block) for each of the ``total`` slots."""
    tasks = max(sources.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_SLOTS))
    runs = (sources.where("n_slots > 0")
            .withColumn("run", F.explode(F.expr(f"sequence(0L, n_slots - 1, {RUN_SLOTS}L)")))
            .repartition(tasks, "source_key", "run"))
    cards = runs.withColumn("card", F.explode(F.sequence(
        F.col("first_card") + F.col("run"),
        F.col("first_card") + F.least(F.col("run") + RUN_SLOTS, F.col("n_slots")) - 1)))
    place = permuted(F.col("card"), F.lit(total), F.lit(0), seed + 2)
    # One row for each shard and source: the slots that the source got there.
    shares = checkpointed(
        cards.select("source_key", "blocks", place.alias("place"))
        .groupBy(F.floor(F.col("place") / shard_slots).alias("shard"), "source_key", "blocks")
        .agg(F.array_sort(F.collect_list((F.col("place") % shard_slots).cast("int"))).alias("slots"))
        .withColumn("n", F.size("slots")).withColumn("chunk", F.floor(F.col("shard") / CHUNK_SHARDS)))
    numbered = (_with_start(shares, "n", "shard").repartition(tasks, "shard", "source_key")
                .select("shard", "source_key", "blocks", "start", F.posexplode("slots").alias("number", "slot"))
                .withColumn("number", F.col("start") + F.col("number")))
    key = F.struct("source_key", F.floor(F.col("number") / F.col("blocks")))
    return numbered.select("shard", "slot", "source_key", permuted(
        F.col("number") % F.col("blocks"), F.col("blocks"), key, seed).alias("block"))


def mixed_texts(docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each time a piece is taken.

    A row's text is cut out of the document, from the piece's first word up to the next
    piece, so that all pieces of a document joined together are its exact text.  Rows
    are in the order of the mix within each partition, and a partition holds whole
    stretches of a shard.
    """
    uses = (mix.pieces.join(mix.slots, ["source_key", "block"]).groupBy("id")
            .agg(F.collect_list(F.struct("from_word", "n_words", "shard", "slot")).alias("uses")))
    # Columns go by their positions meanwhile, as their names may be any.
    places = [f"column_{i}" for i in range(len(docs.columns))]
    id_place, text_place = (places[docs.columns.index(c)] for c in (id_col, text_col))
    text = F.array_join(F.slice("words", (F.col("use.from_word") + 1).cast("int"), F.col("use.n_words").cast("int")), "")
    rows = (docs.toDF(*places).join(uses.withColumnRenamed("id", id_place), id_place)
            .withColumn("words", F.regexp_extract_all(text_place, F.lit(SPACED_WORD), F.lit(0)))
            .withColumn("use", F.explode("uses")).withColumn(text_place, text)
            .select(*places, "use.shard", "use.slot"))
    return (rows.repartition("shard", F.floor(F.col("slot") / STRETCH_SLOTS))
            .sortWithinPartitions("shard", "slot", id_place).select(places).toDF(*docs.columns))
