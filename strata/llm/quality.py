"""Document quality by weak supervision.

Simple rules vote for good or bad text, or abstain.  Expectation-maximisation
estimates from their agreement alone how often each rule is right, and the
posterior probability of good text replaces a filter that all rules must pass.
All work on documents is DataFrame operations; the estimation reads only the
number of documents for each combination of votes, at most 3 ** rules numbers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import WORD, checkpointed, without_white_space

SYMBOLS = "#*$%&|<>"
WINDOW = 8
GOOD, BAD, ABSTAIN = 1, 0, -1


def bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside runs of WINDOW words that occur twice or more, each word counted once."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(places: Column) -> Column:  # sorted starts of repeated runs
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, at: F.struct(
            (seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n"), (at + WINDOW).alias("end")))["n"]

    def repeated(pairs: Column) -> Column:  # (hash, start), sorted
        twice = F.filter(pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"]))
        return covered(F.sort_array(F.transform(twice, lambda p: p["at"])))

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bind(pairs, repeated))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(bind(hashes, count))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules look at, one row per document; NULL counts as the empty text."""
    text = F.coalesce(docs[text_col], F.lit(""))
    words = bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    lines = bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda found: F.struct(
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")))
    def left_by(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, ""))

    return (docs.select(docs[id_col].alias("id"), words.alias("w"), lines.alias("l"),
                        F.char_length(without_white_space(text)).alias("word_chars"),
                        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
                        left_by(r"[^\p{Lu}]+").alias("n_capitals"),
                        left_by(r"[\p{L}\p{N}\s]+").alias("n_marks"),
                        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]{2}")).alias("n_doubled_marks"))
            .select("id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
                "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines",
                "n_capitals", "n_marks", "n_doubled_marks")]))


def votes() -> dict[str, Column]:
    """Each rule's vote, from the columns of text_statistics.

    Every defect is seen by two rules or more, since only agreement tells which
    rules are right.
    """
    def rule(bad: str, good: str = "false") -> Column:
        return F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)

    return {
        "length": rule("n_words < 10"),
        "repetition": rule("10 * n_repeat_words > 3 * n_words", "10 * n_repeat_words <= n_words"),
        "lines": rule("10 * n_dup_lines > 3 * n_lines"),
        "symbols": rule("10 * n_symbols > n_words", "100 * n_symbols <= n_words"),
        "marks": rule("100 * n_marks > 12 * word_chars", "100 * n_marks <= 8 * word_chars"),
        "doubled_marks": rule("10 * n_doubled_marks > n_words", "100 * n_doubled_marks <= n_words"),
        "capitals": rule("10 * n_capitals > 3 * word_chars"),
        "word_length": rule("word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    }


@dataclass(frozen=True)
class VoteModel:
    prior: float                            # share of good documents
    right: list[tuple[float, float]]        # per rule: how often a vote is GOOD for good and for bad text

    def log_odds(self, rule: int, vote: int) -> float:
        good, bad = self.right[rule]
        return {GOOD: math.log(good / bad), BAD: math.log((1 - good) / (1 - bad)), ABSTAIN: 0.0}[vote]

    def posterior(self, pattern: tuple[int, ...]) -> float:
        odds = math.log(self.prior / (1 - self.prior)) + sum(self.log_odds(i, v) for i, v in enumerate(pattern))
        return 1 / (1 + math.exp(-odds))


def fit_votes(counts: dict[tuple[int, ...], int], rules: int, rounds: int = 50) -> VoteModel:
    """Estimate the rules' accuracies from the number of documents per combination of votes."""
    model = VoteModel(0.7, [(0.8, 0.3)] * rules)
    for _ in range(rounds if counts else 0):
        good = {p: n * model.posterior(p) for p, n in counts.items()}
        right = []
        for i in range(rules):
            # Prior counts keep every accuracy off 0 and 1, and each rule pointing its way.
            up = sum(g for p, g in good.items() if p[i] == GOOD) + 8
            of = sum(g for p, g in good.items() if p[i] != ABSTAIN) + 10
            up_bad = sum(counts[p] - g for p, g in good.items() if p[i] == GOOD) + 3
            of_bad = sum(counts[p] - g for p, g in good.items() if p[i] != ABSTAIN) + 10
            right.append((up / of, up_bad / of_bad))
        total = sum(counts.values())
        model = VoteModel((sum(good.values()) + 7) / (total + 10), right)
    return model


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every document and ``quality``, its probability of being good text.

    An empty table gives an empty result.  Other columns of ``docs`` are ignored.
    """
    rules = votes()
    voted = checkpointed(text_statistics(docs, id_col, text_col).withColumns(
        {f"vote_{name}": vote for name, vote in rules.items()}))
    columns = [f"vote_{name}" for name in rules]
    counts = {tuple(r[c] for c in columns): r["count"] for r in voted.groupBy(*columns).count().collect()}
    model = fit_votes(counts, len(rules))
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for i, column in enumerate(columns):
        odds += (F.when(F.col(column) == GOOD, model.log_odds(i, GOOD))
                 .when(F.col(column) == BAD, model.log_odds(i, BAD)).otherwise(0.0))
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumnRenamed("id", id_col)
