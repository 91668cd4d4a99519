"""Removal of lines that many documents share.

Navigation bars, licence notes and other boilerplate repeat from document to
document.  A line that occurs in ``min_docs`` documents or more is kept in
the document with the largest key and dropped from all others.

What is known of the lines lies in sorted runs (:class:`LineRuns`): in how many
documents a line occurs and the largest key among them.  Documents come in
batches, from the largest keys down.  A new batch is anti-joined with the runs:
what they have settled, namely that a line is shared and that no document of
the batch can be its holder, needs no more rows.  The other lines of the batch
become a run of their own.  When a level has ``fanout`` runs, they are merged
into one run of the next level, so a batch meets only a logarithmic number of
runs.  The runs can be stored, and the documents of later days added without
reading the old ones again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.text import BLANKS, ascii_lower, bound, lines, numbered
from geoloom.session import cut_lineage

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 6
#: A line with more than this share of all occurrences of shared lines is common; so there are fewer than 1 / share.
COMMON_SHARE = 0.001


class LineRuns:
    """Lines with their number of documents ``n`` and largest key ``holder``,
    in levelled runs.

    Every run is partitioned and sorted by ``line`` in the same way, so that
    a merge join with it moves no rows of the run.
    """

    def __init__(self, partitions: int, min_docs: int = MIN_DOCS, fanout: int = 2):
        self.partitions, self.min_docs, self.fanout = partitions, min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> Iterable[DataFrame]:
        return (run for level in self.levels for run in level)

    def add(self, pairs: DataFrame) -> None:
        """Add a batch: the distinct ``doc`` and ``line`` of documents that are
        in no earlier batch."""
        # Counted per task first, so a common line is no burden on one.
        batch = pairs.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("holder"))
        for run in self.runs():
            settled = run.filter(F.col("n") >= self.min_docs).select("line", F.col("holder").alias("known"))
            same = (batch["line"] == settled["line"]) & (settled["known"] >= batch["holder"])
            batch = batch.join(settled.hint("merge"), same, "left_anti")
        self._push(0, batch)

    def _push(self, level: int, rows: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(cut_lineage(rows.repartition(self.partitions, "line").sortWithinPartitions("line")))
        if len(runs) == self.fanout:
            self.levels[level] = []
            self._push(level + 1, _merged(runs))

    def shared(self) -> DataFrame:
        """The lines of ``min_docs`` documents or more."""
        return _merged(list(self.runs())).filter(F.col("n") >= self.min_docs)

    def save(self, path: str) -> None:
        """Write all runs, merged into one, to a new folder."""
        _merged(list(self.runs())).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, partitions: int, min_docs: int = MIN_DOCS, fanout: int = 2) -> LineRuns:
        """Runs that :meth:`save` has written, as a run of a high level."""
        out = cls(partitions, min_docs, fanout)
        out.levels = [[] for _ in range(8)]
        out._push(8, spark.read.parquet(path))
        return out


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("n").alias("n"), F.max("holder").alias("holder"))


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without outer white space and
    with A-Z in lower case, as a 128-bit digest.  Null for short lines."""
    key = F.btrim(line, F.lit(BLANKS))
    return F.when(F.char_length(key) >= MIN_CHARS, F.unhex(F.md5(ascii_lower(key))))


def document_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``line``: the distinct keys of the long lines of each document."""
    keys = F.filter(F.transform(lines(F.col(text)), line_key), lambda k: k.isNotNull())
    return docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.explode(F.array_distinct(keys)).alias("line"))


def dropped_lines(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """``doc``, ``dropped``: the documents that lose lines and the keys of
    these lines."""
    shared = cut_lineage(shared)
    common = F.col("n") > COMMON_SHARE * (shared.agg(F.sum("n")).first()[0] or 0)
    # The few common lines are sent to all tasks; of the others, no line is much of a task's work.
    found = pairs.join(F.broadcast(shared.filter(common)), "line").unionByName(pairs.join(shared.filter(~common), "line"))
    return found.filter(F.col("doc") != F.col("holder")).groupBy("doc").agg(F.collect_set("line").alias("dropped"))


def without_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``_lines``: a struct of ``n_lines`` before dropping,
    ``n_dropped`` and ``text``, the kept lines joined by line feeds.

    A null or empty text is one empty line, which stays.  ``key`` is an
    integer; rows that share a key count as one document, and a row without a
    key keeps all its lines and does not count.  All columns are kept.
    """
    columns = docs.columns
    docs, key, text = numbered(docs, key, text)
    # Rows that share a key may hold the same line.
    pairs = cut_lineage(document_lines(docs, key, text).distinct())
    cuts = pairs.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0] or []
    runs = LineRuns(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_docs)
    place = sum((F.col("doc") > cut).cast("int") for cut in sorted(set(cuts))) if cuts else F.lit(0)
    for i in reversed(range(len(set(cuts)) + 1)):
        runs.add(pairs.filter(place == i))
    drop = dropped_lines(pairs, runs.shared())
    # The lists of dropped lines are the small side; the texts need no sort.
    joined = docs.join(drop.hint("shuffle_hash"), docs[key] == drop["doc"], "left")
    lost = F.coalesce("dropped", F.array().cast("array<binary>"))
    stays = lambda x: ~F.coalesce(F.array_contains(lost, line_key(x)), F.lit(False))
    kept = lambda every: F.when(F.col("dropped").isNull(), every).otherwise(F.filter(every, stays))
    result = bound(lines(F.col(text)), lambda every: bound(kept(every), lambda left: F.struct(
        F.size(every).cast("long").alias("n_lines"), (F.size(every) - F.size(left)).cast("long").alias("n_dropped"),
        F.array_join(left, "\n").alias("text"))))
    return joined.select(*docs.columns, result.alias("_lines")).toDF(*columns, "_lines")
