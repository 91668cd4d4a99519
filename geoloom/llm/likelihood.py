"""Scoring texts by a language model that is learnt from the corpus.

Words fall into classes: each of the most frequent words is one, and all
others share a class with words of the same ending.  A hidden Markov model
says which classes follow each other; within a class, a word is as likely as
its share of the class.  Both parts are exact, so a score is the probability
of the whole text.  Baum-Welch training sums the expected counts of all
partitions, in as many rounds as asked for.

The model has a bounded size and is sent to the tasks.  The vocabulary has
not: the counts of its ``COMMON`` most frequent words are sent, and all rarer
words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.llm.arrow_text import column_bytes, lower_words, slices
from geoloom.llm.hidden_markov import HiddenMarkovModel
from geoloom.session import stored

COMMON = 100_000
OWN_CLASS = 2_000
ENDINGS = 256
N_CLASSES = OWN_CLASS + ENDINGS + 1
END = N_CLASSES - 1
ADDED = 0.1
SYMBOLS_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words with their counts, most frequent first."""

    words: pa.Array
    counts: np.ndarray

    def ranks(self, words: pa.Array) -> np.ndarray:
        """The rank of each of ``words``, or -1."""
        return pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)


def word_classes(words: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """The class of each word: its rank, or a number made of its last two
    bytes."""
    data, ends = column_bytes(words)
    last = data[ends - 1].astype(np.int64)
    before = np.where(np.diff(ends, prepend=0) > 1, data[ends - 2], 0) if len(ends) else last
    return np.where((ranks >= 0) & (ranks < OWN_CLASS), ranks, OWN_CLASS + (31 * last + before) % ENDINGS)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0):
            found = lower_words(part.column(0))[0].value_counts()
            yield pa.record_batch([found.field(0), found.field(1)], names=["word", "n"])


def _read(common: CommonWords):
    """One row per text: its classes, what its common words add to the score,
    and its rarer words."""
    logs = np.append(np.log10(common.counts + ADDED), 0.0)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words, per_row = lower_words(part.column(1))
                ranks = common.ranks(words)
                row = np.repeat(np.arange(len(per_row)), per_row)
                classes = np.full(len(words) + len(per_row), END, np.uint16)
                classes[np.arange(len(words)) + row] = word_classes(words, ranks)
                size = 2 * np.append(0, np.cumsum(per_row + 1)).astype(np.int32)
                rare = np.flatnonzero(ranks < 0)
                coded = words.take(pa.array(rare)).dictionary_encode()
                key, n = np.unique(row[rare] * (len(coded.dictionary) + 1) + coded.indices.to_numpy(), return_counts=True)
                in_row, code = np.divmod(key, len(coded.dictionary) + 1)
                pairs = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(code)), pa.array(n)], ["word", "n"])
                bounds = np.searchsorted(in_row, np.arange(len(per_row) + 1)).astype(np.int32)
                yield pa.record_batch([
                    part.column(0),
                    pa.array(per_row + 1),
                    pa.array(np.bincount(row[ranks >= 0], minlength=len(per_row))),
                    pa.array(np.bincount(row, logs[ranks], minlength=len(per_row))),
                    pa.Array.from_buffers(pa.binary(), len(per_row), [None, pa.py_buffer(size), pa.py_buffer(classes)]),
                    pa.ListArray.from_arrays(bounds, pairs),
                    part.column(2),
                    part.column(3),
                ], names=["row", "n_tokens", "n_common", "common_log", "classes", "rare", "_key", "_learn"])
    return read


READ = "row long, n_tokens long, n_common long, common_log double, classes binary, rare array<struct<word: string, n: long>>"


def _sequences(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with their classes end to end and their lengths."""
    for part in slices(batch, column, 2 * SYMBOLS_AT_ONCE):
        data, ends = column_bytes(part.column(column))
        yield part, np.ascontiguousarray(data).view(np.uint16), np.diff(ends, prepend=0) // 2


def trained(sequences: DataFrame, frequency: np.ndarray, n_states: int, rounds: int) -> HiddenMarkovModel:
    """Fit a model to ``sequences`` (``classes``) by Baum-Welch."""
    model = HiddenMarkovModel.initial(frequency, n_states)
    for _ in range(rounds):
        def expected(batches: Iterable[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for _, symbols, lengths in _sequences(batch, 0):
                    total = total + model.expected(symbols, lengths)
            if not np.isscalar(total):
                yield pa.record_batch([np.arange(len(total)), total], names=["i", "n"])

        rows = sequences.mapInArrow(expected, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
        if rows.num_rows:
            counts = np.empty(rows.num_rows)
            counts[rows["i"].to_numpy()] = rows["n"].to_numpy()
            model = HiddenMarkovModel.from_counts(counts, n_states)
    return model


def scored(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text", n_states: int = 8,
           rounds: int = 5) -> DataFrame:
    """One row per row of ``docs``: its key, ``learn``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where the boolean column ``learn`` is true.
    A text has its words and one end as tokens; null counts as empty.
    ``base_score`` is the log10 probability when tokens are drawn one by one
    from the smoothed word counts, ``score`` that of the model.  Repeated rows
    count, and are scored, each.  Without rows to learn from nothing is known
    and ``base_score`` is zero.
    """
    read = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(learn), F.lit(False)).alias("_learn"), read.alias("_text"))
    vocabulary = stored(rows.filter("_learn").select("_text").mapInArrow(_count, "word string, n long")
                        .groupBy("word").agg(F.sum("n").alias("n")))
    top = vocabulary.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common = CommonWords(top["word"].combine_chunks(), top["n"].to_numpy())
    n_ends = rows.filter("_learn").count()

    def by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            yield pa.record_batch([word_classes(words, common.ranks(words)), batch.column(1)], names=["class", "n"])

    sizes = np.zeros((N_CLASSES, 2))
    for r in vocabulary.mapInArrow(by_class, "class long, n long").groupBy("class").agg(F.sum("n"), F.count("n")).collect():
        sizes[r[0]] = r[1:]
    sizes[END] = n_ends, min(1, n_ends)
    n_train, n_distinct = int(sizes[:, 0].sum()), int(sizes[:, 1].sum())
    # Only endings have room for words that were never seen.
    shared = (np.arange(N_CLASSES) >= OWN_CLASS) & (np.arange(N_CLASSES) < END)
    class_log = np.log10(sizes[:, 0] + ADDED * np.where(shared, sizes[:, 1] + 1, 1))

    # The table fixes the row numbers, which tell repeated rows apart.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "_text", "_key", "_learn")
    schema = T.StructType(T.StructType.fromDDL(READ).fields + [numbered.schema[c] for c in ("_key", "_learn")])
    texts = stored(numbered.mapInArrow(_read(common), schema))
    model = trained(texts.filter("_learn").select("classes"), sizes[:, 0] / max(1, n_train), n_states, rounds)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, symbols, lengths in _sequences(batch, 1):
                begins = np.cumsum(lengths) - lengths
                value = model.log10_likelihood(symbols, lengths) - np.add.reduceat(class_log[symbols], begins)
                yield pa.record_batch([part.column(0), value], names=["row", "class_score"])

    scores = texts.select("row", "classes").mapInArrow(score, "row long, class_score double")
    rare = texts.select("row", F.explode("rare").alias("w")).select("row", "w.word", F.col("w.n").alias("times"))
    rare = rare.join(vocabulary.hint("shuffle_hash"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_log"),
        F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_rare"))
    end_log = float(np.log10(n_ends + ADDED))
    word_log = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) + end_log
    out = texts.drop("classes", "rare").join(scores, "row").join(rare, "row", "left")
    return out.select(
        F.col("_key").alias(key), F.col("_learn").alias(learn), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + min(1, n_ends)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (word_log - F.col("n_tokens") * float(np.log10(n_train + ADDED * (n_distinct + 1)))).alias("base_score"),
        (word_log + F.col("class_score")).alias("score"))
