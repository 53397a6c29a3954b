"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document's set holds its distinct word shingles.  Documents with equal sets are
one class from the start, and one of them stands for all.  MinHash bands put
similar classes into common buckets.  The MinHash samples are also folded into a
bitmap of parities, an odd sketch: the bits in which two sketches differ tell a
high similarity precisely, so most false candidates go before any set is read.
What is left is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed, mark_likely
from strata.llm.graph import BAND_BITS, link_buckets

ROWS = 6       # samples of a band, or fewer for low thresholds
MISSED = 2e-6  # share of the pairs right at the threshold that agree in no band
SKETCH_LONGS = 8
# Odd factors of the hash functions, from a fixed seed.
FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, ROWS << BAND_BITS, np.uint64) * 2 + 1
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SLACK = 0.25  # how far below the threshold an estimate may lie and still be confirmed
# Finer sketches, for the few documents that stay apart from others of their buckets: the
# estimate's standard deviation is below 0.018, so the slack is about four of them.
FINE_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, 1024, np.uint64) * 2 + 1
FINE_LONGS = 16
FINE_SLACK = 0.07


def banding(percent: int) -> tuple[int, int]:
    """(bands, rows): the samples that find pairs at the threshold, but for MISSED of them."""
    similarity = min(percent, 99) / 100
    for rows in range(ROWS, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-similarity ** rows))
        if bands <= 1 << BAND_BITS:
            return bands, rows
    raise ValueError(f"{percent}% is too low a threshold for near-duplicates")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``words`` words, A-Z in lower case.

    A shorter text is one shingle; a text without words, or NULL, has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    count = max(1, len(tokens) - words + 1)
    total = np.full(count, min(len(tokens), words), np.uint64)
    for i in range(min(words, len(tokens))):
        total = mixed(total * GOLDEN + hashes[i:i + count])
    return np.unique(total)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[i:i + 2048, None] * factors).min(axis=0), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """Parity bitmap: each sample flips one bit, so equal samples of two sets cancel out."""
    bits = mixed(samples + np.arange(len(samples), dtype=np.uint64) * GOLDEN) % np.uint64(64 * longs)
    parity = np.bincount(bits.astype(np.int64), minlength=64 * longs) % 2
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """One key for the samples of each band."""
    return mixed(samples.reshape(-1, rows) * FACTORS[:rows]).sum(axis=1, dtype=np.uint64).view(np.int64)


def sketch_similarity(a: list[Column], b: list[Column], samples: int) -> Column:
    """Similarity estimated from the number of differing bits of two sketches, given by their longs."""
    size = 64 * len(a)
    differing = sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b)), F.lit(0))
    share = F.least(2 * differing / size, F.lit(0.999))
    return 1 + size / (4 * samples) * F.log(1 - share)


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids (one column, id); few others are shuffled to find them."""
    return mark_likely(docs, "id", ids).where("_likely").drop("_likely").join(ids, "id", "left_semi")


def _traits(docs: DataFrame, words: int, percent: int, id_type: str) -> DataFrame:
    """(id, traits): each document's set size, band keys and finer sketch, as fields of their own."""
    bands, per_band = banding(percent)
    fields = ["size", *(f"band{i}" for i in range(bands)), *(f"bits{i}" for i in range(FINE_LONGS))]

    def traits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.zeros((len(batch), len(fields)), np.int64)
            for row, text in zip(rows, batch["text"]):
                shingles = shingle_set(text, words)
                keys = band_keys(signature(shingles, FACTORS[:bands * per_band]), per_band)
                fine = odd_sketch(signature(shingles, FINE_FACTORS), FINE_LONGS)
                row[:] = np.concatenate([[len(shingles)], keys, fine])
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, batch.index, fields)], axis=1)

    return (docs.mapInPandas(traits, f"id {id_type}, " + ", ".join(f"{f} long" for f in fields))
            .select("id", F.struct(*fields).alias("traits")))


def _possible(percent: int, a: Column, b: Column, band: Column) -> Column:
    """Whether two documents may be linked, and ``band`` is the first in which they agree."""
    earlier = F.lit(False)
    for i in range(banding(percent)[0] - 1):
        earlier |= (band > i) & (a[f"band{i}"] == b[f"band{i}"])
    bits = lambda traits: [traits[f"bits{i}"] for i in range(FINE_LONGS)]
    return ((100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"])) & ~earlier
            & (sketch_similarity(bits(a), bits(b), len(FINE_FACTORS)) >= percent / 100 - FINE_SLACK))


def _features(docs: DataFrame, words: int, percent: int, id_type: str) -> DataFrame:
    bands, per_band = banding(percent)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, words)
                lowest = signature(shingles, FACTORS[:bands * per_band])
                rows.append((key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             band_keys(lowest, per_band), odd_sketch(lowest)))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.mapInPandas(features, f"id {id_type}, n_shingles long, set_key binary, bands array<long>, "
                                      "sketch array<long>")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int,
               id_type: str) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, after a look at their sketches."""
    sketches = classes.select("id", "sketch", "n_shingles")
    bits = lambda sketch: [F.get(sketch, F.lit(i)) for i in range(SKETCH_LONGS)]
    likely = checkpointed(
        pairs.join(sketches.toDF("a", "sketch_a", "size_a"), "a").join(sketches.toDF("b", "sketch_b", "size_b"), "b")
        .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        .where(sketch_similarity(bits("sketch_a"), bits("sketch_b"), math.prod(banding(percent)))
               >= percent / 100 - SLACK)
        .select("a", "b"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"id": part["id"], "shingles": [
                    shingle_set(t, words).view(np.int64) for t in part["text"]]})

    needed = checkpointed(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct())
    full = _texts_of(docs, needed).mapInPandas(sets, f"id {id_type}, shingles array<long>")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return checkpointed(likely.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
                        .where(100 * shared >= percent * union).select("a", "b"))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id it is linked to.

    Two documents are linked if ``percent`` of a hundred shingles of either are in
    both.  Links carry on: a component holds all that can be reached.  Documents
    without words are linked with nothing.  Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    features = checkpointed(_features(texts, words, percent, id_type))
    stands = checkpointed(features.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("class_id")))
    classes = features.join(stands.select(F.col("class_id").alias("id")), "id", "left_semi")

    components = link_buckets(
        classes.select("id", "bands"), lambda pairs: _confirmed(pairs, classes, texts, words, percent, id_type),
        lambda ids: _traits(_texts_of(texts, checkpointed(ids)), words, percent, id_type), partial(_possible, percent))
    components = components.toDF("class_id", "component_id")
    found = stands.join(components, "class_id", "left").select(
        "set_key", F.coalesce("component_id", "class_id").alias("component_id"))
    return (features.join(found, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
