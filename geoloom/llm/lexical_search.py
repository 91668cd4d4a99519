"""Ranked search for the documents that best match each of a set of items.

A document is reduced to those of its terms that occur in an item, in order of
how many documents hold them.  A block of such vectors is laid into a tree in
which documents with the same first terms share a path.  Of the documents below
a node, the largest count of every term and the smallest length factor ``m``
bound what any of them can score.  A depth-first search goes through the tree
for all items at once and leaves a branch as soon as its bound is below the
worst of the documents found so far.

The score of a document is the sum, over an item's terms with repeats, of
``w * ((1000000000 * tf) div (1000 * tf + 12 * m))``: BM25 with ``k1 = 1.2``
and ``b = 0.25`` in whole numbers.  ``w`` is a term's weight and ``tf`` its
count in the document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geoloom.llm.arrow_text import lower_words, slices
from geoloom.session import stored

#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 256
#: A branch with this many documents or fewer is scored without a bound.
LEAF = 32

# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
_APART = np.array([not (c >= 0x80 or chr(c).isalnum()) for c in range(256)])


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return lower_words(texts, _APART)


def _vectors(vocabulary: list[str]):
    """For each row its number of terms, and which terms of the vocabulary it
    holds how often."""
    known = pa.array(vocabulary, pa.string())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                terms, counts = _terms(batch.column(1))
                number = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(batch)), counts)
                keys, times = np.unique((row * len(known) + number)[number >= 0], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
                lists = lambda x: pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32)))
                yield pa.record_batch(
                    [batch.column(0), pa.array(counts.astype(np.int64)), lists(keys % max(len(known), 1)), lists(times)],
                    names=["doc_id", "n_terms", "terms", "times"])
    return run


def partial_scores(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * m)


class TermTree:
    """Documents in order of their term lists, which is the order of the
    leaves of a tree in which equal beginnings share a path: a node is a range
    of documents and the number of terms they share."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray):
        ends = np.cumsum(counts)
        raw, starts = terms.astype(">u4").tobytes(), ends - counts
        paths = [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.ids, self.m, self.counts = ids[order], m[order], counts[order]
        self.ends = np.append(0, np.cumsum(self.counts))
        at = np.arange(self.ends[-1]) + np.repeat(starts[order] - self.ends[:-1], self.counts)
        self.terms, self.times = terms[at], times[at]

    def bound(self, low: int, high: int, weights: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The most that a document from ``low`` to ``high`` can score for
        each of ``items``, from the largest counts and the smallest ``m``."""
        part = slice(self.ends[low], self.ends[high])
        most = np.zeros(len(weights), np.int64)
        np.maximum.at(most, self.terms[part], self.times[part])
        held = np.flatnonzero(most)
        return partial_scores(most[held], self.m[low:high].min()) @ weights[held[:, None], items]

    def scores(self, low: int, high: int, weights: np.ndarray, items: np.ndarray) -> np.ndarray:
        """One row per document, one column for each of ``items``."""
        part = slice(self.ends[low], self.ends[high])
        each = partial_scores(self.times[part], np.repeat(self.m[low:high], self.counts[low:high]))
        return np.add.reduceat(each[:, None] * weights[self.terms[part][:, None], items], self.ends[low:high] - self.ends[low])

    def branches(self, low: int, high: int) -> list[tuple[int, int]]:
        """The ranges below the node of ``low`` to ``high``; none if all these
        documents have the same terms."""
        first, last = (self.terms[self.ends[i]:self.ends[i + 1]] for i in (low, high - 1))
        n = min(len(first), len(last))
        differ = np.flatnonzero(first[:n] != last[:n])
        depth = differ[0] if len(differ) else n
        if depth == len(last):
            return []
        at = np.minimum(self.ends[low:high] + depth, self.ends[-1] - 1)
        step = np.where(self.counts[low:high] > depth, self.terms[at], -1)
        cuts = [low, *(np.flatnonzero(np.diff(step)) + low + 1).tolist(), high]
        return list(zip(cuts[:-1], cuts[1:]))


def best_of(tree: TermTree, weights: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """For each item (a column of ``weights``) the ``k`` best documents of the
    tree as ``(score, -id)``, in no order."""
    best: list[list[tuple[int, int]]] = [[] for _ in range(weights.shape[1])]
    least = np.ones(weights.shape[1], np.int64)  # what a document needs to be of use to an item
    todo = [(0, len(tree.ids), np.arange(weights.shape[1]))] if len(tree.ids) else []
    while todo:
        low, high, items = todo.pop()
        branches = []
        if high - low > LEAF:
            items = items[tree.bound(low, high, weights, items) >= least[items]]
            branches = tree.branches(low, high) if len(items) else []
        if branches:
            todo += [(a, b, items) for a, b in reversed(branches)]
            continue
        for a in range(low, high, LEAF) if len(items) else ():
            b = min(a + LEAF, high)
            scores = tree.scores(a, b, weights, items)
            for i, j in zip(*np.nonzero(scores >= least[items])):
                item, entry = items[j], (int(scores[i, j]), -int(tree.ids[a + i]))
                if len(best[item]) < k:
                    heapq.heappush(best[item], entry)
                else:
                    heapq.heappushpop(best[item], entry)
                if len(best[item]) == k:
                    least[item] = best[item][0][0]
    return best


def _ranked(questions: list[Counter], weight: list[int], ranks: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best documents of each batch for each question.  ``ranks`` gives
    the place of a term by falling frequency, by which the other arguments
    know it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(weight), len(questions)), np.int64)
        for i, terms in enumerate(questions):
            for term, times in terms.items():
                weights[term, i] = weight[term] * times
        for batch in batches:
            n, lists = batch.column(1).to_numpy(), batch.column(2)
            offsets = lists.offsets.to_numpy()
            counts, part = np.diff(offsets).astype(np.int64), slice(offsets[0], offsets[-1])
            terms, times = ranks[lists.values.to_numpy()[part]], batch.column(3).values.to_numpy()[part].astype(np.int64)
            order = np.lexsort((terms, np.repeat(np.arange(len(batch)), counts)))
            tree = TermTree(batch.column(0).to_numpy(), 75 + 25 * n * n_docs // n_terms, counts, terms[order], times[order])
            rows = np.array([(i, -d, s) for i, found in enumerate(best_of(tree, weights, k)) for s, d in found], np.int64)
            yield pa.record_batch(list(map(pa.array, rows.reshape(-1, 3).T)), names=["item", "doc_id", "score"])
    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: for each item
    the ``k`` documents with the highest scores above zero, equal scores by
    smaller key.

    A term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, where ``df``
    of the ``N`` documents with terms hold it, and the length factor is ``m = 75
    + (25 * n * N) div L`` for a document with ``n`` of all ``L`` terms.  Terms
    are runs of ASCII letters and digits and of characters beyond ASCII; A-Z
    are lower-cased.

    Null texts have no terms.  The distinct texts of one item are taken
    together, and items without a key are left out.  Documents without a key
    count in ``N``, ``L`` and ``df`` but are not ranked; repeated rows are
    ranked each.  ``docs`` may have any size; ``items`` is a set of questions,
    searched in passes of about ``ITEMS_PER_PASS``.
    """
    asked = items.filter(F.col(item_key).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).distinct()
    passes = max(1, math.ceil(asked.count() / ITEMS_PER_PASS))
    found = None
    for i in range(passes):
        part = _search(docs, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k, key, text)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, items: DataFrame, k: int, key: str, text: str) -> DataFrame:
    """The best documents of every part of ``docs`` for each of ``items``."""
    counted: dict = {}
    for item, content in items.collect():
        counted.setdefault(item, Counter()).update(_terms(pa.array([content]))[0].to_pylist())
    vocabulary = sorted(set().union(*counted.values()))
    read = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    vectors = stored(read.mapInArrow(_vectors(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<int>"))
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    by_frequency = sorted(range(len(vocabulary)), key=lambda t: (-held.get(t, 0), t))
    rank = {vocabulary[t]: r for r, t in enumerate(by_frequency)}
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in by_frequency]
    questions = [Counter({rank[t]: n for t, n in c.items()}) for c in counted.values()]
    search = _ranked(questions, weight, np.argsort(by_frequency), n_docs, n_terms, k)
    found = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(counted)), StructType([StructField("item", LongType()), items.schema["item_id"]]))
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
