"""Mixing sources to target weights.

Every source's documents are laid end to end and cut into blocks whose lengths
differ by one word at most.  A source gets as many slots in the mix as its
target asks for, but at least one if it has words, and
its slots are dealt to the output shards at random, so the counts of a source
over the shards are one multinomial draw whose total is exact.  Slot ``k`` of
a source takes the block that a pseudorandom permutation of the source's
blocks puts at ``k``; a second pass begins when all blocks are taken.  Slots
and blocks then meet in a join on (source, block number), a key that no
large source can crowd.

Everything random is a hash of numbers, so reruns give the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.text import words
from geoloom.session import cut_lineage

ROUNDS = 16


@dataclass(frozen=True)
class Mix:
    """What to mix: ``weights`` are dealt in turn to the sources in order of
    name, the null source last.  The mix has ``share`` times the words of the
    input, but takes no source more than ``max_passes`` times."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    max_passes: int = 2
    block_words: int = 128
    blocks_per_shard: int = 8192
    docs_per_run: int = 10_000
    seed: int = 7


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """One row per source with its ``source_size`` and ``target`` in words.

    A target is ``min(max_passes * source_size, level * weight)``, where the
    level is such that the targets add up to ``share`` of all words.  In order
    of ``source_size / weight`` the full sources come first, so the level
    follows from running sums.  These windows see one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(mix.weights)
    per = per.withColumn("weight", F.get(F.array(*map(F.lit, mix.weights)), turn).cast("double"))
    per = per.withColumn("most", F.col("source_size") * float(mix.max_passes))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = mix.share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per = per.withColumn("level", left / weight_left)
    # The first source that its level does not fill sets the level of all that follow.
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "level")))
    per = per.withColumn("level", level.over(everything)["level"])
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return per.select("source", "source_size", "n_docs", target.alias("target"))


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """``index`` under a pseudorandom permutation of ``0 .. n - 1``.

    Each round pairs ``x`` with ``k - x`` modulo ``n`` and swaps the two or
    not, as a hash of the pair says.  Every round is a permutation for any
    ``n``, so all of them together are one.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, r), n) - x, n)
        return F.when(F.xxhash64(seed, r, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index, swap)


def slots(sources: DataFrame, mix: Mix) -> DataFrame:
    """``source_no``, ``shard``, ``slot``, ``block``: which block fills each
    slot of the mix."""
    n_slots = F.round(F.col("target") / F.col("source_size") * F.col("n_blocks")).cast("long")
    n_slots = F.greatest(F.lit(1), F.least(n_slots, mix.max_passes * F.col("n_blocks")))
    total = F.sum("n_slots").over(Window.partitionBy())
    chunk = 10_000
    # With a fixed number of partitions, few rows that grow to many are not put into one task.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (sources.filter("target > 0")
            .withColumn("n_slots", n_slots).withColumn("shards", F.ceil(total / mix.blocks_per_shard))
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(n_slots - 1) div {chunk}"))))
            .repartition(tasks, "source_no", "run"))
    first = F.col("run") * chunk
    each = runs.withColumn("slot", F.explode(F.sequence(first, F.least(first + chunk, F.col("n_slots")) - 1)))
    seed = F.xxhash64(F.lit(mix.seed), "source_no")
    return each.select(
        "source_no", F.pmod(F.xxhash64(seed, "slot", F.lit("shard")), F.col("shards")).alias("shard"), "slot",
        permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), seed).alias("block"))


def laid_out(sizes: DataFrame, sources: DataFrame, mix: Mix) -> DataFrame:
    """``sizes`` with ``start``, the words of the source before the row.

    The rows of a source are spread over runs of about ``docs_per_run`` rows,
    so that running sums are taken within a run, and then over the runs.
    """
    rows = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / mix.docs_per_run)))
    within = Window.partitionBy("source_no", "run").orderBy("doc_id", "size")
    runs = rows.groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("source_no", "run", F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("run_start"))
    inner = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (rows.withColumn("inner", inner).join(runs, ["source_no", "run"])
            .withColumn("start", F.col("run_start") + F.col("inner")))


def mixed(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id", text: str = "text",
          source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Mix ``docs``; returns the plan of the mix and what it takes of each row.

    The plan has a row for each piece of a document in a slot: ``shard``,
    ``slot``, ``source``, ``doc_id``, ``first_word`` and ``n_words``.  The
    second table has one row per row of ``docs``: ``doc_id``, ``size``,
    ``source_size``, ``target`` and ``taken``, all in words.

    A null or blank text has no words and none are taken.  The null source is
    a source like the others.  Repeated rows are laid out one after the other.
    An empty input gives two empty tables.
    """
    sizes = cut_lineage(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                                    F.size(words(F.col(text))).cast("long").alias("size")))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = cut_lineage(
        source_targets(sizes, mix).withColumn("source_no", number)
        .withColumn("n_blocks", F.ceil(F.col("source_size") / mix.block_words)).coalesce(1))
    rows = cut_lineage(laid_out(sizes, sources, mix).select(
        "doc_id", "source", "source_no", "size", "source_size", "n_blocks", "target", "start"))
    # The first ``longer`` blocks of a source have a word more than the others, which have ``n``.
    pieces = rows.filter("size > 0").withColumns({"n": F.expr("source_size div n_blocks"), "longer": F.expr("source_size % n_blocks")})
    block_of = lambda word: F.expr(f"greatest(({word}) div (n + 1), ({word} - longer) div n)")
    block_start = lambda block: block * F.col("n") + F.least(block, F.col("longer"))
    pieces = pieces.withColumn("block", F.explode(F.sequence(block_of("start"), block_of("start + size - 1"))))
    begin = F.greatest(F.col("start"), block_start(F.col("block")))
    end = F.least(F.col("start") + F.col("size"), block_start(F.col("block") + 1))
    pieces = pieces.withColumn("first_word", begin - F.col("start")).withColumn("n_words", end - begin)
    # Spark cannot foresee how many slots a source gets and would broadcast them at any size.
    filled = slots(sources, mix).hint("merge")
    plan = pieces.join(filled, ["source_no", "block"]).select(
        "shard", "slot", "source", "doc_id", "first_word", "n_words")
    uses = filled.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses")).hint("merge")
    taken = (pieces.join(uses, ["source_no", "block"]).groupBy("source_no", "start")
             .agg(F.sum(F.col("n_words") * F.col("uses")).alias("taken")))
    # A row with words starts where no other row of its source does.
    start = F.when(F.col("size") > 0, F.col("start"))
    result = rows.withColumn("start", start).join(taken, ["source_no", "start"], "left")
    return plan, result.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_texts(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """The mix of ``docs`` itself: the pieces of documents with their text, in
    the ``shard`` and ``slot`` of :func:`mixed`, in order of ``place``.

    A piece keeps the white space behind its words, so the pieces of a text
    put together give the text.  ``key`` is without repeats, except that a row
    may repeat as a whole.
    """
    plan, _ = mixed(docs, mix, key, text, source)
    uses = plan.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "source", "first_word", "n_words")).alias("uses"))
    texts = docs.groupBy(F.col(key).alias("doc_id")).agg(F.max(text).alias("text"))
    # Every word begins a part, but for white space in front of the first.
    parts = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    pieces = texts.join(uses, "doc_id").withColumn("parts", parts).select("doc_id", "parts", F.explode("uses").alias("u"))
    return pieces.select("u.shard", "u.slot", "u.source", "doc_id", "u.first_word", "u.n_words",
                         F.array_join(F.slice("parts", F.col("u.first_word") + 1, F.col("u.n_words")), "").alias("text"))
