"""Exact ranked search: the best documents for each query text, by term weights.

A document is a sparse vector of what each term adds to a score, and a query adds up the
terms that it holds: an inner product.  Each task arranges its documents in ball trees.
A node knows the centroid of its vectors and their greatest distance from it, which
bounds every inner product below it.  A query takes the node with the highest bound
first and stops when no bound reaches the worst document it would keep.  Documents
in the leaves are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

BLOCK_BYTES = 16 << 20   # query texts searched at a time; they are held by the driver and each task
TREE_ENTRIES = 1 << 20   # vector entries of one tree
LEAF_DOCUMENTS = 128
SLACK = 1e-9             # relative allowance for rounding in bounds, far above that of doubles

# Upper-case letters become lower-case and all other ASCII characters but digits separate terms.
# Characters beyond ASCII consist of bytes that stay as they are.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_type: str) -> DataFrame:
    """(id, n, terms, counts): a document's length, and the numbers and counts of known terms."""
    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                found = terms_of(text)
                known = [(vocabulary[t], c) for t, c in Counter(found).items() if t in vocabulary]
                entries = np.array(known, np.int32).reshape(-1, 2)
                rows.append((key, len(found), entries[:, 0].tobytes(), entries[:, 1].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])

    return docs.mapInPandas(vectors, f"id {id_type}, n long, terms binary, counts binary")


def _document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=size)
        terms = np.flatnonzero(held)
        yield pd.DataFrame({"term": terms, "held": held[terms]})

    totals = np.zeros(size, np.int64)
    for row in vectors.select("terms").mapInPandas(count, "term long, held long").groupBy("term").sum("held").collect():
        totals[row[0]] = row[1]
    return totals


class BallTree:
    """Documents given by the rows of a sparse matrix of whole numbers: (row, term, value) entries."""

    def __init__(self, ids: list, row: np.ndarray, term: np.ndarray, value: np.ndarray, terms: int):
        self.ids, self.terms = ids, terms
        self.children: list[tuple[int, int] | None] = []
        self.leaves: list[tuple | None] = []
        self.radius: list[float] = []
        self._centres: list[tuple[np.ndarray, np.ndarray]] = []
        self._dense = np.zeros(terms)
        self._build(np.arange(len(ids)), row, term, value)
        sizes = [len(t) for t, _ in self._centres]
        at = np.concatenate([t for t, _ in self._centres])
        order = np.argsort(at, kind="stable")
        # Centroids by term: a query reads only the entries of its own terms.
        self.centre_node = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.centre_value = np.concatenate([v for _, v in self._centres])[order]
        self.centre_start = np.searchsorted(at[order], np.arange(terms + 1))
        self.radii = np.array(self.radius)

    def _distances(self, rows: int, row: np.ndarray, term: np.ndarray, value: np.ndarray, squares: np.ndarray,
                   point: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Squared distance of each row from a point given by its terms and values."""
        self._dense[point[0]] = point[1]
        inner = np.bincount(row, value * self._dense[term], rows)
        self._dense[point[0]] = 0
        return squares - 2 * inner + point[1] @ point[1]

    def _build(self, docs: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> int:
        """Add the node of these documents, whose entries are given, and all below it; return its number."""
        real, node = value.astype(float), len(self.children)
        squares = np.bincount(row, real * real, len(docs))
        mean = np.bincount(term, real, self.terms) / len(docs)
        at = np.flatnonzero(mean)
        distances = self._distances(len(docs), row, term, real, squares, (at, mean[at]))
        # Differences of large squares lose digits; the allowance covers more than that.
        self.radius.append(math.sqrt(max(distances.max(), 0.0) + SLACK * (squares.max() + mean @ mean)))
        self._centres.append((at, mean[at]))
        self.children.append(None)
        self.leaves.append(None)
        side = None
        if len(docs) > LEAF_DOCUMENTS:
            def from_row(far: int) -> np.ndarray:
                own = row == far
                return self._distances(len(docs), row, term, real, squares, (term[own], real[own]))
            one = from_row(int(distances.argmax()))
            side = one > from_row(int(one.argmax()))
        if side is None or side.all() or not side.any():
            self.leaves[node] = (docs, row, term, value)
            return node
        parts = []
        for chosen in (side, ~side):
            number = np.cumsum(chosen) - 1
            own = chosen[row]
            parts.append(self._build(docs[chosen], number[row[own]], term[own], value[own]))
        self.children[node] = (parts[0], parts[1])
        return node

    def search(self, terms: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """``best`` with the documents of this tree: the ``k`` first by (-score, id), scores above 0."""
        lengths = self.centre_start[terms + 1] - self.centre_start[terms]
        at = np.repeat(self.centre_start[terms] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        inner = np.bincount(self.centre_node[at], self.centre_value[at], len(self.radii))
        bounds = (inner + math.sqrt(len(terms)) * self.radii) * (1 + SLACK) + 1
        wanted = np.zeros(self.terms, bool)
        wanted[terms] = True
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            least = -best[-1][0] if len(best) == k else 1
            if -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            docs, row, term, value = self.leaves[node]
            held = wanted[term]
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, row[held], value[held])
            found = np.flatnonzero(scores >= least)
            if len(found):
                best = sorted(best + [(-int(scores[i]), self.ids[docs[i]]) for i in found])[:k]
        return best


def _search(vectors: DataFrame, queries: list[tuple[object, np.ndarray]], weights: np.ndarray, n_docs: int,
            n_terms: int, k: int, schema: str) -> DataFrame:
    """The ``k`` best documents of each task for each query."""
    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[BallTree]:
        held: list[pd.DataFrame] = []

        def tree() -> BallTree:
            part = pd.concat(held, ignore_index=True)
            sizes = part["terms"].map(len).to_numpy() // 4
            row = np.repeat(np.arange(len(part)), sizes)
            term = np.frombuffer(b"".join(part["terms"]), np.int32)
            count = np.frombuffer(b"".join(part["counts"]), np.int32).astype(np.int64)
            norm = 100 - 90 + 90 * part["n"].to_numpy() * n_docs // n_terms
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[row]))
            return BallTree(part["id"].tolist(), row, term, value, len(weights))

        size = 0
        for batch in batches:
            ends = np.cumsum(batch["terms"].map(len).to_numpy() // 4)
            at = 0
            while at < len(batch):  # a batch may hold the entries of several trees
                before = ends[at - 1] if at else 0
                to = max(int(np.searchsorted(ends, before + TREE_ENTRIES - size, "right")), at + (not held))
                held.append(batch.iloc[at:to])
                size += (ends[to - 1] if to else 0) - before
                at = to
                if at < len(batch):
                    yield tree()
                    held, size = [], 0
        if size:
            yield tree()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple]] = [[] for _ in queries]
        for tree in trees(batches):
            best = [tree.search(terms, found, k) for (_, terms), found in zip(queries, best)]
        yield pd.DataFrame([(item, key, -score) for (item, _), found in zip(queries, best) for score, key in found],
                           columns=["item", "id", "score"])

    return vectors.where(F.octet_length("terms") > 0).mapInPandas(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` documents with the highest score above 0 for each query.

    Terms are runs of digits, letters and all characters beyond ASCII, with A-Z in lower case.
    Rare terms weigh more, and long documents need more occurrences.  Equal scores rank by id.
    A query counts each term once; the texts of queries with the same id are taken as one.  NULL and
    empty texts have no terms.  Rows without an id are left out, and other columns ignored.

    Queries are searched in blocks of bounded size, each against all documents.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("id IS NOT NULL")
    asked = (queries.select(queries[query_id_col].alias("item"), queries[query_text_col].alias("text"))
             .where("item IS NOT NULL AND text IS NOT NULL"))
    id_type, item_type = (f.schema[0].dataType.simpleString() for f in (texts, asked))
    schema = f"item {item_type}, id {id_type}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        terms: dict[object, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update(terms_of(text))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms.values())))}
        if not vocabulary:
            continue
        vectors = checkpointed(_vectors(texts, vocabulary, id_type))
        n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held) + 1)))
                            for held in _document_counts(vectors, len(vocabulary))], np.int64)
        sets = [(item, np.array(sorted(vocabulary[t] for t in own), np.int64)) for item, own in terms.items() if own]
        found = found.union(_search(vectors, sets, weights, n_docs, n_terms, k, schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item", "rank", "id", "score"))
