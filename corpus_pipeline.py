"""Preparing a text corpus for training, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables.  All but the last return documents with the same
columns; the last returns the mixed corpus in pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import decontamination, line_dedup, quality_rules, simhash, source_mix
from geoloom.session import read_table, stored


def row_key(docs: DataFrame) -> Column:
    """The id of a document; without one, a number made from its whole row,
    from 2**62 up and so behind the ids."""
    made = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id"), made)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share.

    Documents without an id count by their :func:`row_key` and lose lines like
    all others.
    """
    cut = line_dedup.without_shared_lines(docs.withColumn("_key", row_key(docs)), "_key").withColumn("text", F.col("_lines.text"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Documents without an id are compared like all others and stay without one;
    a group keeps one of them only if none of its documents has an id.  Of rows
    that repeat as a whole, one is kept.
    """
    keyed = docs.withColumn("_key", row_key(docs))
    groups = simhash.near_duplicates(keyed, "_key")
    firsts = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(firsts, "_key", "left_semi").select(docs.columns).distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents, with or without an id, that do not give benchmark items away."""
    keyed = docs.withColumn("_key", row_key(docs))
    found = decontamination.with_contamination(keyed, read_table(spark, data_dir, "benchmark"), "_key")
    return found.filter("NOT _found.contaminated").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: the text of each piece of a document in a slot.

    The pieces of a document without an id have its :func:`row_key` as
    ``doc_id``, so that they can be told from those of others.
    """
    return source_mix.mixed_texts(docs.withColumn("_key", row_key(docs)), key="_key")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
