"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit, over hashed
character n-grams, tells the languages whose codeword has the bit set from the
others.  A text gets the language whose codeword loses least against the
classifiers' margins, each weighted by how well its bit separates the
languages.  A small lead over the second language marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 15
MIN_BITS = 15
PART = 1 << 18  # n-grams scored at a time
LETTERS_ONLY = np.array([i if i >= 128 or 97 <= i <= 122 else 32 for i in range(256)], np.uint8)


def ngrams(text: str) -> np.ndarray:
    """Hashed n-grams of two and three bytes, without those inside gaps between words."""
    letters = LETTERS_ONLY[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    padded = np.concatenate([[32], letters, [32, 32]]).astype(np.uint32)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    inside = b != 32
    pairs = (a * 256 + b)[inside] * np.uint32(0x9E3779B1)
    triples = (a * 65536 + b * 256 + c)[inside] * np.uint32(0x85EBCA6B)
    return np.concatenate([pairs, triples + np.uint32(0x27D4EB2F)]) >> np.uint32(17)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def codewords(languages: int) -> np.ndarray:
    """Codewords of 1 and -1, rows of a Hadamard matrix: any two differ in half their bits.

    Bits that are the same for every language are left out.
    """
    order = MIN_BITS + 1
    while order <= languages:
        order *= 2
    i, j = np.arange(1, languages + 1)[:, None], np.arange(order)
    parity = np.bitwise_count((i & j).astype(np.uint64)) % 2
    code = 1 - 2 * parity.astype(np.int64)
    return code[:, (code != code[0]).any(axis=0)] if languages > 1 else code[:, :1]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits
    weights: np.ndarray   # n-grams x bits
    scale: np.ndarray     # margin at which a bit is as sure as for its weakest language

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> "LanguageModel":
        """``counts`` holds (lang, ngram, n): how often each language shows each n-gram."""
        languages = sorted(counts["lang"].unique())
        seen = np.zeros((len(languages), FEATURES))
        np.add.at(seen, (np.searchsorted(languages, counts["lang"]), counts["ngram"].to_numpy()), counts["n"])
        share = (seen + 0.5) / (seen.sum(axis=1, keepdims=True) + 0.5 * FEATURES)
        code = codewords(len(languages))
        up, down = code.T > 0, code.T < 0
        mean = lambda side: (side @ share + 1e-9) / np.maximum(side.sum(axis=1, keepdims=True), 1)
        weights = np.log(mean(up) / mean(down)) if len(languages) > 1 else np.ones((1, FEATURES))
        scale = np.abs((share @ weights.T)).min(axis=0)
        return cls(languages, code, np.ascontiguousarray(weights.T, np.float32), np.maximum(scale, 1e-3))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability and whether the next one comes close."""
        if not has_letter(text):
            return UNKNOWN, 0.0, False
        grams = ngrams(text)
        total = np.zeros(self.code.shape[1])
        for i in range(0, len(grams), PART):
            total += self.weights[grams[i:i + PART]].sum(axis=0, dtype=np.float64)
        margin = total / max(len(grams), 1) / self.scale
        loss = np.log1p(np.exp(-np.clip(self.code * margin, -30, 30))) @ (self.scale / self.scale.sum())
        odds = np.exp(-8 * (loss - loss.min()))
        odds /= odds.sum()
        best = int(loss.argmin())
        runner_up = np.delete(odds, best).max(initial=0.0)
        return self.languages[best], float(odds[best]), bool(odds[best] < 2 * runner_up)


def count_ngrams(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, ngram, n) over all labelled documents; at most FEATURES rows a language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = seen.setdefault(lang, np.zeros(FEATURES, np.int64))
                grams = ngrams(text)
                for i in range(0, len(grams), PART):
                    counts += np.bincount(grams[i:i + PART], minlength=FEATURES)
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "ngram": at, "n": counts[at]})

    rows = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).dropna()
    return (rows.mapInPandas(count, "lang string, ngram int, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit the model on every document that has a text and a language; None without any."""
    counts = count_ngrams(labelled, text_col, lang_col).toPandas()
    return LanguageModel.fit(counts) if len(counts) else None


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score (0 to 1) and ambiguous.

    Texts that are NULL or have no letter are ``und`` with score 0, and so is
    every text without a model.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for batch in batches:
            found = [own.predict(t) if own else (UNKNOWN, 0.0, False) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "ambiguous": [f[2] for f in found]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInPandas(predict, f"id {id_type}, lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("id", id_col))
