"""Removal of text that occurs earlier in the corpus, by suffix arrays.

Every run of ``LENGTH`` bytes that also starts earlier, in the same document
or in one with a smaller key, is removed wherever it repeats.

Neighbours in a suffix array share their longest prefixes, so one array over
all texts would show every repeat.  To spread the work, texts are cut into
parts by content.  Each window of ``LENGTH`` bytes names its anchor, the
``GRAM``-byte string in it with the smallest hash, and a run of windows with
the same anchor is one part.  Equal windows have equal anchors, so repeats
always meet among the parts of one anchor.  Parts that are equal as a whole
are counted as copies of the first.  The different parts of an anchor go to
one shard, whose suffix array and common prefixes show what they share.

An anchor with more text than a shard should hold is split by its windows:
then only windows that are equal as a whole meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.llm.arrow_text import column_bytes
from geoloom.llm.suffix_array import permuted_common_prefixes, suffix_array
from geoloom.llm.text import numbered
from geoloom.session import stored

LENGTH = 100
GRAM = 24
SLICE_BITS = 18
SHARD_BYTES = 2_000_000
CROWD_BYTES = 4_000_000
SEPARATOR = 0xFF  # in no UTF-8 text

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
RESULT = "n_bytes: long, spans: array<struct<start: int, end: int>>, kept: binary"
PART = "anchor long, digest long, doc long, start int, size int, loops boolean"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Grams:
    """Hashes of all ``GRAM``-byte strings of a slice of text, and digests of
    longer stretches made from them."""

    UP = _powers(0x2545F4914F6CDD1D, (1 << SLICE_BITS) + LENGTH)
    DOWN = _powers(pow(0x2545F4914F6CDD1D, -1, 1 << 64), (1 << SLICE_BITS) + LENGTH)

    def __init__(self, part: np.ndarray):
        words = np.ndarray((len(part) - 7,), "<u8", part.data, strides=(1,))
        h = words[:-16] * _ODD[0] + words[8:-8] * _ODD[1] + words[16:] * _ODD[2]
        h ^= h >> np.uint64(32)
        h *= _ODD[3]
        self.hashes = h ^ (h >> np.uint64(32))
        self.sums = np.append(np.uint64(0), np.cumsum(self.hashes * self.UP[:len(h)]))

    def digests(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        whole = (self.sums[starts + sizes - GRAM + 1] - self.sums[starts]) * self.DOWN[starts]
        return whole ^ (sizes.astype(np.uint64) * _ODD[3])

    def anchors(self) -> np.ndarray:
        """For each window its smallest hash, with the place of the first such
        gram in the low bits."""
        low = np.uint64((1 << SLICE_BITS) - 1)
        h = (self.hashes & ~low) | (np.arange(len(self.hashes), dtype=np.uint64) & low)
        width, done = LENGTH - GRAM + 1, 1
        while 2 * done <= width:
            h, done = np.minimum(h[:-done], h[done:]), 2 * done
        return np.minimum(h[:done - width], h[width - done:])


def _parts(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor``, ``digest``, ``start`` in ``data``, ``size`` and ``loops``
    (the anchor occurs again inside) of all parts."""
    step = (1 << SLICE_BITS) - LENGTH
    for low in range(0, len(data) - LENGTH + 1, step):
        grams = _Grams(data[low:low + step + LENGTH - 1])
        found = grams.anchors()
        inside = np.ones(len(found) + 1, bool)
        inside[-1] = False
        first, last = np.searchsorted(ends, [low, low + len(found) + LENGTH])
        for end in ends[first:last] - low:
            inside[max(0, end - LENGTH + 1):max(0, end)] = False
        anchor = found >> np.uint64(SLICE_BITS)
        moved = found[1:] != found[:-1]
        cut = np.append(True, anchor[1:] != anchor[:-1]) | np.append(False, ~inside[:-2])
        starts = np.flatnonzero(cut & inside[:-1])
        stops = np.flatnonzero(np.append(cut, True) | ~inside)
        sizes = stops[np.searchsorted(stops, starts, "right")] - starts + LENGTH - 1
        shifts = np.append(0, np.cumsum(moved))
        loops = shifts[starts + sizes - LENGTH] > shifts[starts]
        yield anchor[starts], grams.digests(starts, sizes), starts + low, sizes, loops


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy()
        data, ends = column_bytes(batch.column(1))
        begins = np.append(0, ends[:-1])
        for anchor, digest, at, size, loops in _parts(data, ends):
            row = np.searchsorted(ends, at, "right")
            yield pa.record_batch(
                [anchor.view(np.int64), digest.view(np.int64), docs[row], (at - begins[row]).astype(np.int32),
                 size.astype(np.int32), loops], names=["anchor", "digest", "doc", "start", "size", "loops"])


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of each part."""
    for batch in batches:
        data, ends = column_bytes(batch.column(3))
        anchors, docs, first = (batch.column(i).to_numpy() for i in range(3))
        for row, (low, high) in enumerate(zip(np.append(0, ends[:-1]), ends)):
            n = high - low - LENGTH + 1
            digests = _Grams(data[low:high]).digests(np.arange(n), np.full(n, LENGTH))
            yield pa.record_batch(
                [np.full(n, anchors[row]), digests.view(np.int64), np.full(n, docs[row]),
                 (first[row] + np.arange(n)).astype(np.int32)], names=["anchor", "digest", "doc", "start"])


def _repeats(shard: pa.Table) -> pa.RecordBatch:
    """The stretches of a shard's parts whose windows start earlier too."""
    rows = shard.combine_chunks().to_batches()[0]
    docs, first = rows.column(1).to_numpy(), rows.column(2).to_numpy().astype(np.int64)
    data, ends = column_bytes(rows.column(3))
    sizes = np.diff(ends, prepend=0)
    part = np.repeat(np.arange(len(sizes)), sizes + 1)
    text = np.full(len(part), SEPARATOR, np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data
    inside = np.arange(len(text)) - (ends - sizes + np.arange(len(sizes)))[part]
    age = (np.unique(docs, return_inverse=True)[1][part] << 32) + first[part] + inside
    order = suffix_array(text)
    new = permuted_common_prefixes(text, order)[order] < LENGTH
    new[0] = True
    oldest = np.minimum.reduceat(age[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    again = np.zeros(len(text), bool)
    again[order] = age[order] > oldest
    at = np.flatnonzero(again & (inside <= sizes[part] - LENGTH))
    gap = (np.diff(at) > LENGTH) | (np.diff(part[at]) > 0)
    head, tail = at[np.append(True, gap)[:len(at)]], at[np.append(gap, True)[:len(at)]]
    start = first[part[head]] + inside[head]
    return pa.record_batch([docs[part[head]], start.astype(np.int32), (tail - head + LENGTH).astype(np.int32)],
                           names=["doc", "start", "size"])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs whole anchors, which arrive in order, into shards."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            table = pa.Table.from_batches(held)
            anchors = table.column(0).to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last:
                yield _repeats(table.slice(0, last))
                held = [pa.table(table.slice(last).take(np.arange(len(anchors) - last))).combine_chunks().to_batches()[0]]
                size = held[0].nbytes
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield _repeats(table)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc``, ``start``, ``size``: stretches of ``texts`` (``doc``, ``bytes``)
    made of windows that start earlier too.  They may overlap."""
    parts = texts.mapInArrow(_cut, PART)
    shared = parts.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
        F.max("loops").alias("any_loops")).filter("n > 1 OR any_loops")
    shared = shared.select("anchor", F.expr("low <> high OR any_loops").alias("varied"))
    held = stored(parts.join(shared.hint("shuffle_hash"), "anchor").drop("loops"))
    firsts = stored(held.groupBy("anchor", "digest", "size", "varied").agg(
        F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("n")))
    copied = firsts.filter("n > 1").select("anchor", "digest", "first")
    copies = held.join(copied.hint("shuffle_hash"), ["anchor", "digest"]).filter(F.struct("doc", "start") != F.col("first"))

    varied = firsts.filter("varied").select("anchor", "size", "first.*")
    crowds = varied.groupBy("anchor").agg(F.sum("size").alias("all")).filter(F.col("all") > CROWD_BYTES)
    crowded = F.col("all").isNotNull()
    varied = varied.join(crowds, "anchor", "left").select("anchor", "size", "doc", "start", crowded.alias("crowded"))
    read = stored(texts.join(varied.hint("shuffle_hash"), "doc").select(
        "anchor", "doc", "start", F.expr("substring(bytes, start + 1, size)").alias("bytes"), "crowded"))
    shards = read.filter("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    within = shards.mapInArrow(_compared, "doc long, start int, size int")

    windows = read.filter("crowded").drop("crowded").mapInArrow(_windows, "anchor long, digest long, doc long, start int")
    oldest = windows.groupBy("anchor", "digest").agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    later = windows.join(oldest.filter("n > 1"), ["anchor", "digest"]).filter(F.struct("doc", "start") != F.col("first"))
    return (copies.select("doc", "start", "size").unionByName(within)
            .unionByName(later.select("doc", "start", F.lit(LENGTH).alias("size"))))


def _merged(starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching stretches joined, as (start, end)."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), (starts + sizes).tolist())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last two columns, bytes and stretches, by the result."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())])
    for batch in batches:
        texts, lists = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
        bounds = lists.offsets.to_numpy()
        starts, sizes = (lists.values.field(i).to_numpy() for i in range(2))
        out = []
        for row, text in enumerate(texts.to_pylist()):
            a, b = bounds[row], bounds[row + 1]
            spans = _merged(starts[a:b], sizes[a:b])
            edges = [0, *(x for s in spans for x in s), len(text)]
            kept = b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2]))
            out.append({"n_bytes": len(text), "spans": [{"start": x, "end": y} for x, y in spans], "kept": kept})
        names = [*batch.schema.names[:-2], "_unique"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(out, kind)], names=names)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``_unique``, a struct of ``n_bytes`` of the UTF-8 text,
    the removed ``spans`` (``start``, ``end`` in bytes, apart from each other)
    and the ``kept`` bytes, which may begin or end inside a character.

    A null text has no bytes.  ``key`` is an integer without repeats; a row
    that repeats as a whole counts once, and all its copies are cut alike.
    Rows without a key stay whole and nothing is removed on their account.
    All columns are kept.
    """
    columns = docs.columns
    docs, key, text = numbered(docs, key, text)
    read = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), read.alias("bytes"))
    found = repeated_spans(texts).groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "size")).alias("_spans"))
    found = stored(found)
    joined = docs.withColumn("_bytes", read).join(found.hint("shuffle_hash"), docs[key] == found["_doc"], "left")
    none = F.array().cast("array<struct<start:int,size:int>>")
    joined = joined.select(*[docs[c] for c in docs.columns], "_bytes", F.coalesce("_spans", none).alias("_spans"))
    result = T.StructType.fromDDL(f"_unique struct<{RESULT}>")
    return joined.mapInArrow(_removed, T.StructType(docs.schema.fields + result.fields)).toDF(*columns, "_unique")
