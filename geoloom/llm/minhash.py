"""Near-duplicate documents by MinHash sketches with an exact check.

A document's set is that of its distinct word shingles.  Its sketch has one
coordinate for each of ``BANDS * ROWS`` bins.  In every round each shingle is
thrown into one bin by a fresh hash, and an empty bin keeps the least hash it
gets.  Two sets agree in a coordinate with the probability of their Jaccard
similarity.  A set is done once all bins are full, which takes a few rounds; if
that luck fails, round ``n + i`` throws every shingle into bin ``i``, so that
no bin stays empty.  The work is that of the set's size plus the sketch's, not
their product, and agreements are at least as concentrated as in independent
draws.

Sets that agree in all coordinates of a band are candidates.  The bands are
long, so texts that merely share a passage rarely meet, and many, so that a
pair at the limit is missed with a probability under 1e-7.  Candidates are not
listed in pairs: each band links its sets to one of them, and the components
of these links are compared as a whole, by blocks, on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.operators.components import components
from geoloom.llm.simhash import shingle_hashes
from geoloom.session import cut_lineage, stored

BANDS, ROWS = 80, 10
#: Sets in a block; two blocks are compared at a time.
BLOCK = 256
_GOLDEN = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sketches(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set; ``hashes`` holds the sets
    end to end, and none is empty."""
    empty = np.uint64(2**64 - 1)
    out = np.full((len(counts), size), empty)
    row = np.repeat(np.arange(len(counts)), counts)
    for i in range(2 * size):
        thrown = mixed(hashes + np.uint64(i * _GOLDEN % 2**64))
        place = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if i < size else i - size
        # Earlier rounds give smaller values, so a full bin stays as it is.
        np.minimum.at(out.reshape(-1), row * size + place, thrown & np.uint64(2**32 - 1) | np.uint64(i << 32))
        if i < 8 or i % 32 == 0:
            open_rows = (out[np.unique(row)] == empty).any(axis=1)
            if not open_rows.any():
                break
            left = np.zeros(len(counts), bool)
            left[np.unique(row)[open_rows]] = True
            hashes, row = hashes[left[row]], row[left[row]]
    return out


def set_prints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set, whatever the order of its members; zero
    for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes + np.uint64(_GOLDEN)), dtype=np.uint64))
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _list_parts(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False).view(np.uint64)[offsets[0]:offsets[-1]], np.diff(offsets).astype(np.int64)


def _sketched(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Some hundred sets at a time bound the size of the sketches.
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                hashes, counts = _list_parts(batch.column(1))
                prints = set_prints(hashes, counts)
                # Smaller sets are only similar enough to equal ones.
                large = counts * (100 - percent) >= percent
                bands = np.zeros((0, BANDS), np.uint64)
                if large.any():
                    values = sketches(hashes[np.repeat(large, counts)], counts[large], BANDS * ROWS).reshape(-1, BANDS, ROWS)
                    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
                    for i in range(ROWS):
                        bands = mixed(bands + values[:, :, i])
                ends = np.append(0, np.cumsum(np.where(large, BANDS, 0))).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0), pa.array(counts), pa.array(prints.view(np.int64), mask=counts == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64)))],
                    names=["doc_id", "n_shingles", "print", "bands"])
    return run


def spanning_links(hashes: np.ndarray, counts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which are connected by pairs with
    ``100 * intersection >= percent * union``: pairs of a set's number and that
    of the first set it is connected with."""
    n = len(counts)
    _, member, times = np.unique(hashes, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), counts)
    shared = times[member] > 1
    member, row = np.unique(member[shared], return_inverse=True)[1], row[shared]
    order = np.argsort(member, kind="stable")
    member, row = member[order], row[order]
    common, width = np.zeros((n, n)), 4096
    for first in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        part = slice(*np.searchsorted(member, [first, first + width]))
        holds = np.zeros((n, width), np.float32)
        holds[row[part], member[part] - first] = 1
        common += holds @ holds.T
    near = 100 * common >= percent * (counts[:, None] + counts[None, :] - common)
    links, seen = [], np.zeros(n, bool)
    for i in range(n):
        if not seen[i]:
            reached, new = np.zeros(n, bool), np.arange(n) == i
            while new.any():
                reached |= new
                new = near[new].any(axis=0) & ~reached
            seen |= reached
            links += [(int(j), i) for j in np.flatnonzero(reached) if j != i]
    return links


def _linked(percent: int):
    def run(table: pa.Table) -> pa.Table:
        hashes, counts = _list_parts(table.column("shingles").combine_chunks())
        prints = table.column("print").to_numpy()
        # A key that repeats with other texts also brought their sets; one row of each print is enough.
        first = np.zeros(len(prints), bool)
        first[np.unique(prints, return_index=True)[1]] = True
        hashes, counts, prints = hashes[np.repeat(first, counts)], counts[first], prints[first]
        links = np.array(spanning_links(hashes, counts, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": prints[links[:, 0]], "b": prints[links[:, 1]]})
    return run


def _checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those rows whose shingles have the digest in ``print``."""
    for batch in batches:
        same = set_prints(*_list_parts(batch.column("shingles"))).view(np.int64) == batch.column("print").to_numpy()
        yield batch.filter(pa.array(same))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest key that can be reached over links) and ``kept`` (whether that is
    the row's own key), for every row of ``docs``.

    Two documents are linked if their sets of ``shingle`` lower-cased words
    have ``100 * intersection >= percent * union``.  A text of fewer words is
    one shingle.  A null or blank text has an empty set and is linked with
    nothing.  Rows that share a key are rows of their own; the rows without a
    key are linked with nothing, have no component and are kept.
    """
    sets = F.array_distinct(shingle_hashes(F.coalesce(F.col(text), F.lit("")), shingle))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = stored(rows.select("doc_id", sets.alias("shingles")).mapInArrow(
        _sketched(percent), "doc_id long, n_shingles long, print long, bands array<long>"))
    named = prints.filter("doc_id IS NOT NULL AND print IS NOT NULL")
    # Exact copies meet here; from now on there is one node for each distinct set.
    nodes = cut_lineage(named.groupBy("print").agg(F.min("doc_id").alias("first")))
    keyed = named.select("print", F.explode("bands").alias("band"))
    leads = keyed.groupBy("band").agg(F.min("print").alias("lead"), F.max("print").alias("last")).filter("lead < last")
    stars = keyed.join(leads.select("band", "lead").hint("shuffle_hash"), "band").filter("print != lead")
    groups = components(stars.select(F.col("print").alias("a"), F.col("lead").alias("b")))
    groups = cut_lineage(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()))
    # A group of many blocks is compared block by block, so that no task gets all of it.
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_blocks"))
    members = (groups.join(sizes, "root").join(nodes, F.col("node") == nodes["print"])
               .select("root", "n_blocks", "print", F.col("first").alias("doc_id")))
    found = rows.join(members.hint("shuffle_hash"), "doc_id").select("root", "n_blocks", "print", sets.alias("shingles"))
    found = found.mapInArrow(_checked, found.schema)
    block = F.pmod(F.xxhash64("print"), F.col("n_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    found = found.select("root", block.alias("block"), "print", "shingles", other.alias("other"))
    links = found.select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "print", "shingles",
    ).groupBy("root", "low", "high").applyInArrow(_linked(percent), "a long, b long")
    roots = components(links)
    nodes = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    names = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(names, "root").select("print", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return prints.select("doc_id", "n_shingles", "print").join(named, "print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
