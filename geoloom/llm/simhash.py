"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles, so similar texts differ in few bits.
Fingerprints are cut into blocks.  Two that differ in at most ``max_bits``
bits agree in all but ``max_bits`` blocks, so a join on every choice of that
many blocks finds them; the distance is then checked.

Thousands of variants of one text can share their blocks.  Pairing them all
would take the square of their number.  Such crowds are linked over hubs:
each fingerprint joins the group of every value within half the distance of
it, and two fingerprints share a group exactly if they are close enough.  An
odd distance has no middle value, so there the groups are those of two values
that differ in one bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.operators.components import components
from geoloom.llm.text import ascii_lower, words
from geoloom.session import cut_lineage

BITS = 64
CROWD = 64


def shingle_hashes(text: Column, n: int) -> Column:
    """XXH64 (seed 42) of every run of ``n`` lower-cased words, joined by
    spaces; of the whole text if it has fewer words."""
    each = lambda ws: F.when(F.size(ws) >= n, F.transform(
        F.sequence(F.lit(0), F.size(ws) - n), lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(ws, i + j) for j in range(n)])))
    ).when(F.size(ws) > 0, F.array(F.xxhash64(F.array_join(ws, " ")))).otherwise(F.array().cast("array<bigint>"))
    return F.get(F.transform(F.array(words(ascii_lower(text))), each), F.lit(0))


def majority(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The fingerprint of each run ``hashes[start : start + count]``: a bit is
    set if it is in over half of them.  An empty run gives zero."""
    out = np.zeros(len(starts), np.uint64)
    full = counts > 0
    if full.any():
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts[full])
            out[full] |= (2 * ones > counts[full]).astype(np.uint64) << np.uint64(bit)
    return out


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        ends = lists.offsets.to_numpy()
        hashes = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)[: ends[-1]]
        prints = majority(hashes, ends[:-1], np.diff(ends)).view(np.int64)
        yield pa.record_batch([batch.column(0), pa.array(prints)], names=["doc_id", "print"])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``print`` (the 64 bits as a long) for every row of ``docs``."""
    read = docs.select(F.col(key).cast("long").alias("doc_id"), shingle_hashes(F.coalesce(F.col(text), F.lit("")), shingle))
    return read.mapInArrow(_fingerprints, "doc_id long, print long")


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a``, ``b``: links between the distinct ``print`` values that join all
    those within ``max_bits`` bits.

    Pairs with few neighbours are listed; of a crowd, each member is linked
    to the smallest member of every hub it shares.
    """
    n_blocks = max_bits + 2
    width = BITS // n_blocks
    masks = [sum(((1 << (width if i < n_blocks - 1 else BITS - i * width)) - 1) << (i * width) for i in kept)
             for kept in combinations(range(n_blocks), n_blocks - max_bits)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    block = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(signed(m))).alias("bits"))
        for i, m in enumerate(masks)]))
    keyed = prints.select("print", block.alias("block"))
    sizes = keyed.groupBy("block").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keyed = cut_lineage(keyed.join(sizes, "block"))
    few = keyed.filter(F.col("n") <= CROWD)
    pairs = few.select("block", F.col("print").alias("a")).join(few.select("block", F.col("print").alias("b")), "block")
    pairs = pairs.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    flips = [0] + [sum(1 << i for i in at) for r in range(1, max_bits // 2 + 1) for at in combinations(range(BITS), r)]
    crowd = keyed.filter(F.col("n") > CROWD).select("print").distinct()
    hubs = crowd.select("print", F.explode(F.array(*[F.lit(signed(f)).cast("long") for f in flips])).alias("flip"))
    hubs = hubs.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("hub"))
    if max_bits % 2:
        # A hub is named by the bit in which its two values differ and the rest, which they share.
        pair = F.explode(F.array(*[F.struct(F.lit(i).alias("bit"), F.lit(signed(~(1 << i) & (1 << BITS) - 1)).cast("long").alias("rest"))
                                   for i in range(BITS)]))
        hubs = hubs.select("print", "hub", pair.alias("pair")).select(
            "print", F.struct("pair.bit", F.col("hub").bitwiseAND(F.col("pair.rest")).alias("rest")).alias("hub")).distinct()
    first = hubs.groupBy("hub").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = hubs.join(first, "hub").select(F.col("print").alias("a"), "b").filter("a != b")
    return pairs.select("a", "b").unionByName(met).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key that can be reached over links of at most ``max_bits``
    differing bits, for every row of ``docs``.

    Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any other.  Repeated rows land in the same component.  Rows
    without a key take part in no component's name.
    """
    prints = cut_lineage(fingerprints(docs, key, text, shingle))
    # Exact copies meet here, so that a component's size is that of its distinct fingerprints.
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(close_pairs(nodes, max_bits))
    nodes = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    names = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
