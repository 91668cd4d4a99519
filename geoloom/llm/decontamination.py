"""Finding benchmark passages in training documents by winnowing.

The hash of every run of ``GRAM`` words is taken, and of every window of
neighbouring hashes the smallest is kept.  Two texts that share ``WINDOW``
words in a row keep the same hash of that stretch, so a join on the kept
hashes misses no shared passage.  Each hit aligns a document with a benchmark
item; the alignment is then extended word by word, which also discards hits
of equal hashes only.

Items shorter than a window must occur whole.  For each such length that
the benchmark has, documents also offer all runs of that many words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm.text import ascii_lower, numbered

WINDOW = 13
GRAM = 7
# Everything in ASCII but digits and small letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A fingerprint holds 34 bits of a hash above the 30 bits of its position.
POSITION_BITS = 30


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; null has none."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _grams(ws: Column, n: int, kind: int) -> Column:
    """A fingerprint for each run of ``n`` words."""
    one = lambda i: F.shiftleft(
        F.xxhash64(F.lit(kind), *[F.get(ws, i + j) for j in range(n)]), POSITION_BITS).bitwiseOR(i.cast("long"))
    return F.when(F.size(ws) >= n, F.transform(F.sequence(F.lit(0), F.size(ws) - n), one)).otherwise(
        F.array().cast("array<bigint>"))


def _winnowed(grams: Column) -> Column:
    """The smallest of each window of ``grams``; both name and use it once."""
    width = WINDOW - GRAM + 1
    least = lambda g: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(g) - width + 1, F.lit(1))), lambda i: F.array_min(F.slice(g, i, width))))
    return F.get(F.transform(F.array(grams), least), F.lit(0))


def _exploded(rows: DataFrame, prints: Column, *carry: str) -> DataFrame:
    one = rows.select(*carry, F.explode(prints).alias("_f")).filter(F.col("_f").isNotNull())
    return one.select(*carry, F.shiftright("_f", POSITION_BITS).alias("print"),
                      F.col("_f").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int").alias("at"))


def _alignments(docs: DataFrame, items: DataFrame, short: Sequence[int]) -> DataFrame:
    """``doc``, ``hits``: per document the items that may occur in it, each
    with its words and the document position of its first word."""
    long = F.size("words") >= WINDOW
    none = F.array().cast("array<bigint>")
    item_prints = F.when(long, _winnowed(_grams(F.col("words"), GRAM, 0))).otherwise(none)
    doc_prints = _winnowed(_grams(F.col("words"), GRAM, 0))
    for n in short:
        whole = _grams(F.col("words"), n, n)
        item_prints = F.when(F.size("words") == n, whole).otherwise(item_prints)
        doc_prints = F.concat(doc_prints, whole)
    ours = _exploded(docs, doc_prints, "doc")
    theirs = _exploded(items, item_prints, "item", "words").withColumnRenamed("at", "item_at")
    found = ours.join(theirs, "print").select("doc", "item", "words", (F.col("at") - F.col("item_at")).alias("shift"))
    return found.distinct().groupBy("doc").agg(F.collect_list(F.struct("item", "words", "shift")).alias("hits"))


def _occurrences(hit: Column, ws: Column) -> Column:
    """The windows of an aligned item that equal the document's words there:
    the item, where each begins in the document, and their length."""
    n = F.least(F.size(hit.words), F.lit(WINDOW))
    equal = lambda j: (hit["shift"] + j >= 0) & (
        F.slice(hit.words, j + 1, n) == F.slice(ws, F.greatest(hit["shift"] + j, F.lit(0)) + 1, n))
    starts = F.transform(F.filter(F.sequence(F.lit(0), F.size(hit.words) - n), equal), lambda j: hit["shift"] + j)
    return F.struct(hit.item.alias("item"), starts.alias("starts"), n.alias("n"))


def with_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", min_percent: int = 5) -> DataFrame:
    """``docs`` with ``_found``, a struct of ``n_words``, ``n_hit`` (words
    inside an occurring window), ``items`` (sorted names of the items that
    have one) and ``contaminated``: at least ``min_percent`` of the words are
    hit.

    Null and wordless texts and items match nothing.  Rows that share a key
    are each checked against the hits of all of them; a row without a key is
    never hit.  Repeated items count once.
    """
    columns = docs.columns
    docs, key, text = numbered(docs, key, text)
    items = benchmark.select(F.col(item).cast("string").alias("item"), plain_words(F.col(item_text)).alias("words"))
    items = items.filter(F.size("words") > 0).distinct()
    lengths = items.filter(F.size("words") < WINDOW).select(F.size("words").alias("n")).distinct().collect()
    read = docs.select(F.col(key).alias("doc"), plain_words(F.col(text)).alias("words"))
    hits = _alignments(read, items, sorted(r.n for r in lengths))
    joined = docs.join(hits.hint("shuffle_hash"), docs[key] == hits["doc"], "left")
    joined = joined.withColumn("_words", plain_words(docs[text]))
    ws = F.col("_words")
    # `ws` is named twice here, so that it is a column and not worked out for each hit.
    found = F.filter(F.transform("hits", lambda h: _occurrences(h, ws)), lambda o: F.size(o.starts) > 0)
    joined = joined.withColumn("_occur", F.when(F.size(ws) > 0, found))
    inside = F.flatten(F.transform("_occur", lambda o: F.flatten(
        F.transform(o.starts, lambda s: F.sequence(s, s + o.n - 1)))))
    n_hit = F.coalesce(F.size(F.array_distinct(inside)), F.lit(0))
    names = F.array_sort(F.array_distinct(F.transform("_occur", lambda o: o.item)))
    n_hit = F.when(F.col("_occur").isNull(), 0).otherwise(n_hit).cast("long")
    out = joined.withColumn("_hit", n_hit)
    return out.select(*[docs[c] for c in docs.columns], F.struct(
        F.size(ws).cast("long").alias("n_words"), F.col("_hit").alias("n_hit"),
        F.coalesce(names, F.array().cast("array<string>")).alias("items"),
        ((F.col("_hit") > 0) & (100 * F.col("_hit") >= min_percent * F.size(ws))).alias("contaminated"),
    ).alias("_found")).toDF(*columns, "_found")
