"""Personal data: fixed patterns first, then contexts learned from what they find.

The fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Cards and phone numbers are seeds.  They stand in contexts: one or two
words before them or one word on each side, with the marks between.  A context whose
numbers are mostly seeds makes its other number-like strings likely identifiers, and
these in turn support further contexts.  Numbers as long as a card's that fail its
checksum are known to be none and count against their contexts.  Spark scores contexts
and strings in turn on the graph that joins them.  Strings in a context that ends with
a high score are reported as kind ``other``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

# Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "other")

DIGIT = re.compile(r"[0-9]")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Number-like strings that contexts may turn into identifiers.
NUMBER_LIKE = re.compile(r"(?<![A-Za-z0-9_.+-])[A-Z]{0,3}[0-9][0-9./-]{4,30}[0-9](?![A-Za-z0-9_-])")
# Seeds from which contexts are learned.
SEEDS = ("card", "phone")
# The last word before a place, read backwards, and the first one after it, each with the marks between.
WORD_BEFORE = regex.compile(r"(?r)(\w+)(\W*)")
WORD_AFTER = re.compile(r"\W*\w+")
SPACE = re.compile(r"\s+")
CONTEXT_CHARS = 80  # longer contexts are compared by digest


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, looked for only around each @."""
    found, used, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in LOCAL_PART:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            found.append(match.span())
            used = match.end()
        else:
            used = at + 1  # nothing before this @ can belong to a later address
        at = text.find("@", used)
    return found


def find_fixed(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind and start; no text has none.

    Within a kind the leftmost match wins, and one that fails its check still uses
    up its characters.
    """
    if not text:
        return []
    found = [("email", *span) for span in find_emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups())]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def contexts_of(text: str, start: int, end: int) -> list[str]:
    """Contexts of text[start:end], which ``_`` stands for: lower case, any digit as 0."""
    before = WORD_BEFORE.match(text, 0, start)
    if not before:
        return []
    found = [f"{before[0]}_"]
    if second := WORD_BEFORE.match(text, 0, before.start()):
        found.append(f"{second[0]}{before[0]}_")
    if after := WORD_AFTER.match(text, end):
        found.append(f"{before[0]}_{after[0]}")
    found = [SPACE.sub(" ", DIGIT.sub("0", c.lower())) for c in found]
    return [c if len(c) <= CONTEXT_CHARS else hashlib.sha256(c.encode()).hexdigest() for c in found]


def find_mentions(text: str | None) -> list[tuple[str, int, int, list[str], str]]:
    """Fixed patterns and number-like strings: (kind, start, end, contexts, value).

    Number-like strings are of kind ``other``, or ``failed`` if they are as long as a card.
    """
    if not text:
        return []
    fixed = find_fixed(text)
    found = [(k, s, e, contexts_of(text, s, e) if k in SEEDS else [], text[s:e]) for k, s, e in fixed]
    if DIGIT.search(text):
        taken, i, reach = sorted((s, e) for _, s, e in fixed), 0, 0
        for m in NUMBER_LIKE.finditer(text):
            while i < len(taken) and taken[i][0] < m.end():
                reach, i = max(reach, taken[i][1]), i + 1
            if reach <= m.start():
                kind = "failed" if len(DIGIT.findall(m[0])) >= 13 else "other"
                found.append((kind, *m.span(), contexts_of(text, *m.span()), m[0]))
    return found


def score_contexts(mentions: DataFrame, rounds: int, min_seeds: int) -> DataFrame:
    """Confidence of contexts, (context, confidence), from the strings that they share with seeds.

    A context's confidence is the mean score of the distinct strings in it, with one
    doubtful string added; it needs ``min_seeds`` distinct seeds.  Seeds score 1 and
    numbers that failed a check 0.  Any other string scores the mean over its uses,
    each of which counts by its best context.
    """
    known = F.when(F.col("kind").isin(*SEEDS), 1.0).when(F.col("kind") == "failed", 0.0)
    uses = checkpointed(mentions.where(F.col("kind").isin(*SEEDS, "failed", "other"))
                        .groupBy("value", "contexts", known.alias("known")).agg(F.count("*").alias("times")))
    edges = checkpointed(uses.select("value", "known", F.explode("contexts").alias("context")).distinct())
    scores = uses.where("known IS NULL").select("value", F.lit(0.0).alias("score")).distinct()
    for step in range(rounds):
        contexts = checkpointed(
            edges.join(scores, "value", "left").groupBy("context")
            .agg((F.sum(F.coalesce("known", "score")) / (F.count("*") + 1)).alias("confidence"),
                 F.count_if(F.col("known") == 1).alias("seeds"))
            .where(F.col("seeds") >= min_seeds).drop("seeds"))
        if step < rounds - 1:
            best = (uses.where("known IS NULL").withColumn("context", F.explode_outer("contexts"))
                    .join(contexts, "context", "left").groupBy("value", "contexts", "times")
                    .agg(F.coalesce(F.max("confidence"), F.lit(0.0)).alias("best")))
            scores = best.groupBy("value").agg((F.sum(F.col("best") * F.col("times")) / F.sum("times")).alias("score"))
    return contexts


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                       min_seeds: int = 5, min_score: float = 0.8) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end).

    Offsets are code points, ends exclusive; spans are ordered by kind as listed in
    KINDS, then by start.  NULL and empty texts give an empty array; other columns
    are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "contexts", "value")
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "mentions": [
                [dict(zip(names, m)) for m in find_mentions(t)] for t in batch["text"]]})

    id_type = docs.schema[id_col].dataType.simpleString()
    found = checkpointed(
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .mapInPandas(scan, f"id {id_type}, mentions array<struct<kind:string,start:int,end:int,"
                           "contexts:array<string>,value:string>>"))
    mentions = found.select("id", F.inline("mentions"))
    telling = score_contexts(mentions, rounds, min_seeds).where(F.col("confidence") >= min_score)
    learned = (mentions.where("kind = 'other'").withColumn("context", F.explode("contexts"))
               .join(telling, "context", "left_semi").groupBy("id")
               .agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned")))
    fixed = F.transform(F.filter("mentions", lambda m: ~m["kind"].isin("other", "failed")),
                        lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return (found.join(learned, "id", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("learned").isNull(), fixed)
                    .otherwise(F.concat(fixed, F.array_sort("learned"))).alias("spans")))
