"""Secret scan: keyword automaton first, anchored patterns near its hits, checksums last.

One pass of an Aho-Corasick automaton finds the keywords with which credentials
begin.  Only there are the patterns tried, each anchored at the keyword.  Access
tokens that carry a checksum (six base-62 digits of the CRC-32 of the thirty
characters before) count only when it is right.  Long hexadecimal runs have no
keyword; one single-class pattern finds them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

# Kinds in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "checked")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

MIN_VALUE = 6
MIN_ACCESS = 20
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOWER_ASCII = {c: c + 32 for c in range(65, 91)}


def checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, end exclusive, ordered by start and kind.

    Matches of one kind never overlap: the leftmost wins, and a match that fails
    its length or checksum still uses up its characters.  No text has no spans.
    """
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # some capitals become two characters
        lowered = text.translate(LOWER_ASCII)
    used = dict.fromkeys(KINDS, 0)
    found = []
    for start, kind in sorted((end - length + 1, kind) for end, (kind, length) in _automaton().iter(lowered)):
        if start < used[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if match is None:
            continue
        used[kind] = match.end()
        if (kind == "assign" and len(match[1]) >= MIN_VALUE
                or kind == "access" and len(match[0]) >= MIN_ACCESS
                or kind == "checked" and checksum(match[1]) == match[2]):
            found.append((start, match.end(), kind))
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end).

    NULL and empty texts give an empty array; other columns of ``docs`` are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "secrets": [
                [{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(t)] for t in batch["text"]]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInPandas(scan, f"id {id_type}, secrets array<struct<kind:string,start:int,end:int>>")
            .withColumnRenamed("id", id_col))
