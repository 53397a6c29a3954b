"""Remove every passage of SPAN bytes that also occurs elsewhere in the corpus.

A suffix array brings equal passages next to each other, but one array of the
whole corpus fits no machine.  So the passages are first dealt out by content.
The smallest hash among a passage's GRAM-byte substrings is its key, and equal
passages have equal keys.  Passages that begin next to each other mostly share a
key and form one stretch of text.  Stretches with equal text are counted, not
sorted.  Different stretches with the same key meet in one task, whose suffixes
are sorted in two stages: those smaller than their successors directly, the rest
by scanning the buckets of first bytes.  Neighbours in that order with a common
prefix of SPAN bytes are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

SPAN = 400
GRAM = 136
WINDOW = SPAN - GRAM + 1  # substrings of GRAM bytes in a passage
SORT_BYTES = 1 << 19      # text sorted at a time
MAX_STRETCHES = 2048      # of one key, sorted in one task; passages of more are compared by digest
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_at(data: bytes) -> np.ndarray:
    """The eight bytes that begin at each position, as one number."""
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,)).astype(np.uint64)


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the GRAM bytes that begin at each position."""
    eight = words_at(data)
    hashes, size = eight, 8
    while size < GRAM - 8:
        hashes = _joined(hashes[:-size], hashes[size:])
        size *= 2
    return _joined(hashes[:-8], eight[size:])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = left * MULTIPLIER + right
    both ^= both >> np.uint64(32)
    both *= MULTIPLIER
    both ^= both >> np.uint64(29)
    return both


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, from minima towards both ends of blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(data: bytes) -> Iterator[tuple[int, int, int, int, bool]]:
    """(key, digest, first, last, inner): passages first..last have one key.

    ``inner`` tells that the stretch may hold one passage twice.
    """
    if len(data) < SPAN:
        return
    hashes = gram_hashes(data)
    keys = sliding_minimum(hashes, WINDOW)
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lasts = np.append(firsts[1:], len(keys)) - 1
    for key, first, last in zip(keys[firsts], firsts.tolist(), lasts.tolist()):
        inner = np.count_nonzero(hashes[first:last + WINDOW] == key) > 1
        yield int(key.view(np.int64)), _signed(xxhash.xxh3_64_intdigest(data[first:last + SPAN])), first, last, inner


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def sort_directly(data: bytes, positions: np.ndarray) -> np.ndarray:
    """``positions`` in the order of the SPAN bytes that begin at each.

    Eight bytes are compared at a time, and only positions that are still tied go on, until
    they are few enough for their passages to be held in memory.
    """
    words = words_at(data + bytes(SPAN + 8))
    order, tied, group = positions.copy(), np.arange(len(positions)), np.zeros(len(positions), np.int64)
    for offset in range(0, SPAN, 8):
        here = order[tied]
        if offset and len(tied) <= SORT_BYTES:
            order[tied] = sorted(here.tolist(), key=lambda i: data[i:i + SPAN])
            break
        word = words[here + offset]
        by = np.lexsort((word, group))
        order[tied], word, group = here[by], word[by], group[by]
        begins = np.append(True, (word[1:] != word[:-1]) | (group[1:] != group[:-1]))[:len(by)]
        alone = begins & np.append(begins[1:], True)[:len(by)]
        tied, group = tied[~alone], np.cumsum(begins)[~alone]
    return order


def suffix_order(data: bytes) -> np.ndarray:
    """Positions of ``data`` in the order of the SPAN bytes that begin there."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger.
    changes = np.flatnonzero(text[:-1] != text[1:])
    following = np.searchsorted(changes, np.arange(n))
    rises = np.append(text[changes] < text[changes + 1], False)[following]
    direct = sort_directly(data, np.flatnonzero(rises))
    direct = np.split(direct, np.cumsum(np.bincount(text[direct], minlength=256))[:-1])

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        found = np.concatenate([*induced[byte], np.zeros(0, np.int64)]).astype(np.int64)
        waves = [found]
        while len(found):  # runs of one byte induce their own bucket
            found = found[found > 0] - 1
            found = found[(text[found] == byte) & ~rises[found]]
            waves.append(found)
        bucket = np.concatenate([*waves, direct[byte]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~rises[before]]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            starts = np.flatnonzero(np.concatenate([[True], text[before][1:] != text[before][:-1]]))
            for part in np.split(before, starts[1:]):
                induced[text[part[0]]].append(part)
    return np.concatenate(order)


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, where passages begin that occur elsewhere in the texts."""
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    order = suffix_order(data)
    order = order[order + SPAN <= ends[np.searchsorted(ends, order, side="right")]]
    words = words_at(data)
    same = np.arange(len(order) - 1)
    for offset in range(0, SPAN, 8):  # common prefixes of neighbours, as far as needed
        same = same[words[order[same] + offset] == words[order[same + 1] + offset]]
    repeated = np.unique(np.concatenate([order[same], order[same + 1]]))
    cuts = np.searchsorted(repeated, ends - [len(t) for t in texts])
    return [part - start for part, start in zip(np.split(repeated, cuts[1:]), ends - [len(t) for t in texts])]


def runs(positions: np.ndarray) -> list[tuple[int, int]]:
    """Sorted positions as ranges (first, last)."""
    if not len(positions):
        return []
    breaks = np.flatnonzero(np.diff(positions) > 1)
    return list(zip(positions[np.append(0, breaks + 1)].tolist(), positions[np.append(breaks, -1)].tolist()))


def _stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at:at + 200]
            yield pd.DataFrame([(i, *s) for i, t in zip(part["id"], part["text"]) for s in stretches((t or "").encode())],
                               columns=["id", "key", "digest", "first", "last", "inner"])


def _stretch_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at:at + 200]
            yield pd.DataFrame([(w["key"], w["digest"], w["many"], data[w["first"]:w["last"] + SPAN])
                                for t, wanted in zip(part["text"], part["wanted"]) for data in [t.encode()]
                                for w in wanted], columns=["key", "digest", "many", "bytes"])


def _sort_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated passages of stretches that arrive ordered by key, several keys at a time."""
    def found(rows: list[tuple]) -> pd.DataFrame:
        starts = repeated_starts([r[2] for r in rows])
        return pd.DataFrame([(k, d, *run) for (k, d, _), s in zip(rows, starts) for run in runs(s)],
                            columns=["key", "digest", "first", "last"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(batch["key"], batch["digest"], batch["bytes"]):
            if size >= SORT_BYTES and row[0] != rows[-1][0]:
                yield found(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield found(rows)


def _passage_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, digest, data in zip(batch["key"], batch["digest"], batch["bytes"]):
            count = len(data) - SPAN + 1
            yield pd.DataFrame({"key": key, "digest": digest, "first": range(count), "passage": [
                xxhash.xxh3_128_digest(data[i:i + SPAN]) for i in range(count)]})


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text, found in zip(batch["id"], batch["text"], batch["found"]):
            data, kept, end, spans = (text or "").encode(), [], 0, []
            for first, last in sorted((f["first"], f["last"]) for f in (found if found is not None else [])):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], last + SPAN)
                else:
                    spans.append([first, last + SPAN])
            for a, b in spans:
                kept.append(data[end:a])
                end = b
            kept = b"".join([*kept, data[end:]])
            rows.append((key, len(data), [{"start": a, "end": b} for a, b in spans], kept))
        yield pd.DataFrame(rows, columns=["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, removed (start, end) and the kept bytes.

    A byte goes if any passage of SPAN bytes around it also begins anywhere else, in
    the same document or another.  All passages are judged on the input, so every
    copy goes.  NULL counts as the empty text; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    found = texts.mapInPandas(_stretch_rows, f"id {id_type}, key long, digest long, first int, last int, inner boolean")
    # Kept on the executors' disks; parts that are lost with one are computed again.
    found.persist(StorageLevel.DISK_ONLY)

    distinct = found.groupBy("key", "digest").agg(
        F.count("*").alias("n"), F.max("inner").alias("inner"),
        *[F.first(c).alias(c) for c in ("id", "first", "last")])  # of one row, any
    keys = (distinct.groupBy("key").agg(F.count("*").alias("stretches"), F.sum("n").alias("total"),
                                        F.max("inner").alias("any_inner")).where("total > 1 OR any_inner"))
    shared = checkpointed(distinct.join(keys, "key").withColumn("many", F.col("stretches") > MAX_STRETCHES))

    wanted = (shared.where("stretches > 1 OR any_inner").groupBy("id")
              .agg(F.collect_list(F.struct("key", "digest", "many", "first", "last")).alias("wanted")))
    pieces = checkpointed(texts.join(wanted, "id").select("text", "wanted")
                          .mapInPandas(_stretch_texts, "key long, digest long, many boolean, bytes binary"))
    sorted_out = (pieces.where("NOT many").drop("many").repartition("key").sortWithinPartitions("key")
                  .mapInPandas(_sort_keys, "key long, digest long, first int, last int"))
    passages = pieces.where("many").drop("many").mapInPandas(
        _passage_digests, "key long, digest long, first int, passage binary")
    again = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    compared = passages.join(again, "passage").select("key", "digest", "first", F.col("first").alias("last"))
    whole = shared.where("n > 1").select("key", "digest", F.lit(0).alias("first"), (F.col("last") - F.col("first")).alias("last"))

    repeated = checkpointed(whole.union(sorted_out).union(compared).groupBy("key", "digest").agg(
        F.collect_set(F.struct("first", "last")).alias("parts")))
    spans = (found.select("id", "key", "digest", F.col("first").alias("at")).join(repeated, ["key", "digest"])
             .select("id", "at", F.inline("parts"))
             .groupBy("id").agg(F.collect_list(F.struct((F.col("at") + F.col("first")).alias("first"),
                                                        (F.col("at") + F.col("last")).alias("last"))).alias("found")))
    spans = checkpointed(spans)
    found.unpersist()
    return (texts.join(spans, "id", "left")
            .mapInPandas(_without, f"id {id_type}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id_col))
