"""Byte-level BPE: vectorised pre-tokenisation, cached pair merging, decoding from offsets.

The split into words follows the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but runs no regular expression.  Each code point gets a class from a table, and
each class is a function from the state before a character to the state after
it.  Such functions compose associatively, so the text is cut into rows whose
functions are scanned side by side; the states that enter the rows then follow
from the rows' total functions.  A word begins wherever a state says so.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Character classes; BREAK separates texts that are scanned together.
LETTER, NUMBER, OTHER, BLANK, SPACE_BEFORE, LAST_BLANK, SHORT, LONG, BREAK = range(9)
# States after a character: inside a run of letters, numbers, others or blanks; after
# a space that belongs to the next word; a contraction lacks one or two characters;
# the word is complete.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, ONE_LEFT, TWO_LEFT, DONE = range(8)
STATES = 8
BEGINS = 8  # added to a state whose character begins a word

# Unicode's White_Space property.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

CACHE_WORDS = 800_000
SCAN_ROWS = 4096
BATCH_CHARS = 1_000_000
SHORT_BYTES = 64  # longer words are merged with a queue
NO_RANK = 1 << 31


def _transitions() -> np.ndarray:
    """State after a character, by its class and the state before; BEGINS marks a new word."""
    fresh = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, BLANK: IN_BLANKS,
             SPACE_BEFORE: AFTER_SPACE, LAST_BLANK: DONE, SHORT: ONE_LEFT, LONG: TWO_LEFT, BREAK: DONE}
    goes_on = {(LETTER, IN_LETTERS): IN_LETTERS, (LETTER, AFTER_SPACE): IN_LETTERS,
               (NUMBER, IN_NUMBERS): IN_NUMBERS, (NUMBER, AFTER_SPACE): IN_NUMBERS,
               (BLANK, IN_BLANKS): IN_BLANKS}
    for kind in (OTHER, SHORT, LONG):  # an apostrophe inside other marks is one of them
        goes_on |= {(kind, IN_OTHERS): IN_OTHERS, (kind, AFTER_SPACE): IN_OTHERS}
    table = np.zeros((9, STATES), np.uint8)
    for kind in range(9):
        for state in range(STATES):
            table[kind, state] = goes_on.get((kind, state), fresh[kind] + BEGINS)
        table[kind, ONE_LEFT], table[kind, TWO_LEFT] = DONE, ONE_LEFT
    return table


TRANSITIONS = _transitions()


@cache
def _code_point_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        major = unicodedata.category(chr(c))[0]
        if major == "L":
            classes[c] = LETTER
        elif major == "N":
            classes[c] = NUMBER
    classes[WHITE] = BLANK
    return classes


def word_starts(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts, each with a NUL after it, as one string, and where words begin in it.

    Each of the separating characters is a word of its own.
    """
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    kinds = _code_point_classes()[points]
    kinds[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = BREAK

    # The last blank before a visible character stands alone, or joins it if it is a space.
    last = np.flatnonzero((kinds[:-1] == BLANK) & (kinds[1:] != BLANK) & (kinds[1:] != BREAK))
    kinds[last] = np.where(points[last] == 32, SPACE_BEFORE, LAST_BLANK)

    quotes = np.flatnonzero(points == 39)
    if len(quotes):
        first = points[quotes + 1]
        second = points[np.minimum(quotes + 2, n - 1)]
        kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce([(first == a) & (second == b) for a, b in pairs])]] = LONG

    return joined, np.flatnonzero(_scan(kinds) >= BEGINS)


def _scan(kinds: np.ndarray) -> np.ndarray:
    """State after each character, from a scan over composed transition functions."""
    n = len(kinds)
    width = -(-n // SCAN_ROWS)
    rows = -(-n // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[:n] = kinds
    grid = np.ascontiguousarray(grid.reshape(rows, width).T).astype(np.intp) * STATES
    flat = TRANSITIONS.ravel()
    total = np.tile(np.arange(STATES), (rows, 1))  # each row's function so far
    for column in grid:
        total = flat[column[:, None] + (total & 7)]
    entry = np.empty(rows, np.uint8)
    state = DONE
    for i in range(rows):
        entry[i], state = state, total[i, state] & 7
    states = np.empty((width, rows), np.uint8)
    for i, column in enumerate(grid):
        states[i] = flat[column + (entry & 7)]
        entry = states[i]
    return states.T.ravel()[:n]


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base-64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the adjacent pair of lowest rank, leftmost first, until none is a token."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SHORT_BYTES:
        return _merge_long(word, ranks)
    cuts = list(range(len(word) + 1))
    pairs = [ranks.get(word[i:i + 2], NO_RANK) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) != NO_RANK:
        i = pairs.index(lowest)
        del pairs[i], cuts[i + 1]
        if i < len(pairs):
            pairs[i] = ranks.get(word[cuts[i]:cuts[i + 2]], NO_RANK)
        if i:
            pairs[i - 1] = ranks.get(word[cuts[i - 1]:cuts[i + 1]], NO_RANK)
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a queue of pairs, so that time grows little faster than the word."""
    n = len(word)
    end = list(range(1, n + 1))  # end of the part that begins here; 0 once it is joined to the left
    before = list(range(-1, n))
    queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, stop = heapq.heappop(queue)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(queue, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(word[left:stop])) is not None:
            heapq.heappush(queue, (rank, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


class Encoder:
    """Encodes texts by one rank table and remembers the words it has merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}  # packed ids

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word; new words are merged once and kept."""
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            for i, found in enumerate(ids):
                if found is None:
                    word = words[i]
                    if (found := self.known.get(word)) is None:
                        merged = merge_pairs(word.encode(), self.ranks)
                        found = self.known[word] = pack(f"{len(merged)}i", *merged)
                    ids[i] = found
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; no special tokens."""
        if not texts:
            return []
        joined, starts = word_starts(texts)
        cuts = starts.tolist()
        parts = self._word_ids([joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])])
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) - 1).tolist()
        return [np.frombuffer(b"".join(parts[a:b]), np.int32) for a, b in zip([0, *(e + 1 for e in ends)], ends)]


class Decoder:
    """Turns ids back into bytes: one buffer of all tokens, and where each begins."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.buffer = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes, and the offset in them at which each token begins."""
        ids = np.asarray(ids, np.int64)
        sizes = self.sizes[ids]
        offsets = np.cumsum(sizes) - sizes
        take = np.arange(int(sizes.sum())) + np.repeat(self.starts[ids] - offsets, sizes)
        return self.buffer[take].tobytes(), offsets


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(load_ranks(path))


@cache
def _decoder(path: str) -> Decoder:
    return Decoder(load_ranks(path))


def _rank_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BATCH_CHARS characters together, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if size:
        yield start, len(texts)


def encode_texts(docs: DataFrame, rank_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of its whole text.

    NULL counts as the empty text and has no tokens; other columns are ignored.
    ``rank_path`` names a rank file that every executor can read; it defaults to
    the multilingual one in the folder ``TOKENIZER_DIR``.
    """
    path = _rank_path(rank_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in _portions(texts):
                yield pd.DataFrame({"id": batch["id"].iloc[a:b], "ids": encoder.encode(texts[a:b])})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInPandas(encode, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col))


def _decoded(ids: list[np.ndarray], decoder: Decoder) -> dict[str, list]:
    """Columns of token ids, the bytes that they decode to, and each token's byte offset."""
    decoded = [decoder.decode(i) for i in ids]
    return {"ids": ids, "bytes": [d[0] for d in decoded], "offsets": [d[1].astype(np.int32) for d in decoded]}


def tokenise(docs: DataFrame, rank_path: str | None = None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """What :func:`decode_ids` makes of :func:`encode_texts`, in one pass.

    Each text is encoded and its ids are decoded again in the same Python worker, so a
    task needs only one, and the ids don't travel between two.
    """
    path = _rank_path(rank_path)

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _encoder(path), _decoder(path)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in _portions(texts):
                yield pd.DataFrame({"id": batch["id"].iloc[a:b], **_decoded(encoder.encode(texts[a:b]), decoder)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInPandas(both, f"id {id_type}, ids array<int>, bytes binary, offsets array<int>")
            .withColumnRenamed("id", id_col))


def decode_ids(tokens: DataFrame, rank_path: str | None = None, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """One row per document: its id, ``ids``, their ``bytes`` and each token's byte offset."""
    path = _rank_path(rank_path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = _decoder(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                ids = [np.zeros(0, np.int32) if i is None else i for i in part["ids"]]
                yield pd.DataFrame({"id": part["id"], **_decoded(ids, decoder)})

    id_type = tokens.schema[id_col].dataType.simpleString()
    return (tokens.select(tokens[id_col].alias("id"), tokens[ids_col].alias("ids"))
            .mapInPandas(decode, f"id {id_type}, ids array<int>, bytes binary, offsets array<int>")
            .withColumnRenamed("id", id_col))
