"""The corpus operators run over stored tables.

Each function takes the session and the folder of the tables and returns a
DataFrame with one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm import (
    decontamination, lexical_search, likelihood, line_dedup, loops, minhash, quality_rules, repeated_text, simhash, source_mix,
    url_reputation)
from geoloom.session import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return source_mix.mixed(read_table(spark, data_dir, "documents"))[1]


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the lines dropped as boilerplate and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_shared_lines(docs).select(
        "doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2("_lines.text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its text measures and whether the quality rules keep it."""
    return quality_rules.judged(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page whether URL rules or its host's reputation allow it.

    A page's URL ends in the number of the document it was made into, whose
    quality label is the page's outcome.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    made = pages.select("page_id", number.try_cast("bigint").alias("doc_id"))
    labels = made.join(read_table(spark, data_dir, "labels"), "doc_id").select("page_id", F.col("quality").alias("good"))
    return url_reputation.judged(pages, labels, URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words and benchmark items found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "_found.n_words", "_found.n_hit", F.size("_found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_found.items", ","), 256).alias("items_sha256"), "_found.contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its fingerprint and the group of near copies it is in."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the bytes removed because they occur earlier, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n = F.col("_unique.n_bytes")
    return repeated_text.without_repeats(docs).select(
        "doc_id", "_unique.n_bytes", (n - F.octet_length("_unique.kept")).alias("n_removed"),
        F.size("_unique.spans").cast("long").alias("n_spans"), F.sha2("_unique.kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its log probability under a language model that learns
    from nine tenths of the documents; the others are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return likelihood.scored(docs.withColumn("learn", learn), "learn").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the group of documents that share most of its word
    shingles, and whether it is the one to keep."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def loop_report(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) how many passages repeat themselves,
    the one with most repeats, and digests of all of them and of the text
    without the repeats."""
    found = docs.select("doc_id", loops.without_loops(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.text")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
