"""Spelling variants: words one edit apart, found by permuterm rotations.

A word is closed by a terminator and rotated.  When the edited character comes last, the
rest of the rotation is a prefix that the other word has too.  With a character
replaced, both rotations are that prefix and one character; with one inserted, the shorter
word's rotation is the prefix itself.  So each word gives, for every position, a rotation
without that character, and a full rotation.  Equal prefixes meet, and every group
is scanned once.

A prefix and a last character make up one word.  A group therefore has at most one member for
each letter of the alphabet, and one more: no group can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

END = "$"  # not a letter
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RATIO = 5  # how much more frequent a word's form has to be


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every run of Latin letters in the whole texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(docs[id_col].alias("id"), F.explode(runs).alias("word"))


def count_words(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def rotations(words: DataFrame) -> DataFrame:
    """(prefix, word, n, skips, first) of every rotation, with and without its last character.

    ``skips`` tells that the last character was left out, and ``first`` that it differs from
    the one before it in the word.  A letter taken from a run of equal ones gives the same
    word wherever it is taken, so only the first of a run is matched with shorter words.
    """
    place = F.col("at")
    rest = F.expr(f"concat(substring(word, at + 1), '{END}', left(word, at - 1))")
    whole = F.expr(f"concat(substring(word, at), '{END}', left(word, at - 1))")
    letter = lambda i: F.substring("word", i, F.lit(1))
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)).alias("at"))
    both = F.array(
        F.struct(rest.alias("prefix"), F.lit(True).alias("skips"),
                 ((place == 1) | (letter(place) != letter(place - 1))).alias("first")),
        F.struct(whole.alias("prefix"), F.lit(False).alias("skips"), F.lit(False).alias("first")))
    return (placed.select("word", "n", "at", F.explode(both).alias("r"))
            .where(F.col("r.skips") <= (place <= F.char_length("word"))).select("r.*", "word", "n"))


def _best(members: Column) -> Column:
    """The most frequent of some members, by code point among equals."""
    return F.element_at(F.array_sort(members), 1)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each word of (word, n) that has others one edit away.

    ``best`` is the most frequent of them, as (minus, word) with its negated count.
    """
    member = F.struct((-F.col("n")).alias("minus"), F.col("word"), F.col("skips"), F.col("first"))
    groups = (rotations(words).groupBy("prefix").agg(F.collect_list(member).alias("members"))
              .where(F.size("members") > 1).select(F.explode("members").alias("m"), "members"))
    # Two that skip a character differ by a replacement, one that does and one that doesn't by an insertion.
    near = F.filter("members", lambda o: (o["word"] != F.col("m.word")) & F.when(
        o["skips"] & F.col("m.skips"), F.lit(True)).otherwise(o["first"] | F.col("m.first")))
    found = groups.select("m.word", near.alias("near")).where(F.size("near") > 0)
    return (found.select("word", F.size("near").alias("k"), _best(F.col("near")).alias("b"))
            .groupBy("word").agg(F.sum("k").alias("n_near"), F.min(F.struct("b.minus", "b.word")).alias("best")))


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word of (word, n).

    A word's form is its most frequent neighbour, if that is at least ``ratio`` times as
    frequent as the word.  The root is where the chain of forms ends.  Words and counts
    must not be NULL and each word must come once, as :func:`count_words` gives them.
    """
    words = checkpointed(words)
    near = checkpointed(near_words(words))
    joined = words.join(near, "word", "left")
    good = -F.col("best.minus") >= ratio * F.col("n")
    result = checkpointed(joined.select(
        "word", F.when(good, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(good, -F.col("best.minus")).alias("form_n")))
    return result.join(_roots(result), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each word with a form.

    Every step doubles the length of the way that is known.  Counts grow by a factor with
    each form, so a chain is short and has no loop.
    """
    steps = checkpointed(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.toDF("root", "next")
        further = steps.join(onward, "root", "left")
        if not further.where("next IS NOT NULL").limit(1).count():
            return steps
        steps = checkpointed(further.select("word", F.coalesce("next", "root").alias("root")))
