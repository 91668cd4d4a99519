"""Near copies by word shingles, repeating passages and ranked search against
plain versions, on small rows that are built here."""

from __future__ import annotations

import random

import plain
import pytest
from pyspark.sql import functions as F

from geoloom.llm import jobs, lexical_search, loops, minhash

SCHEMA = "doc_id long, text string, print string, item long"


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in odd_texts.items()], SCHEMA).repartition(3)


def test_runs_of_random_words():
    r = random.Random(3)
    for _ in range(2000):
        letters, least, repeats = r.choice([1, 2, 3, 5]), r.choice([2, 4, 9, 24]), r.choice([2, 3])
        ws = [x for _ in range(r.randint(0, 8)) for x in [r.randrange(letters) for _ in range(r.randint(1, 7))] * r.randint(1, 6)]
        want = plain.repeating_passages(ws, least, repeats)
        assert loops.runs(ws, least, repeats) == want
        got = loops._without_loops(" ".join(map(str, ws)), least, repeats)["runs"]
        assert [(x["start"], x["length"], x["period"]) for x in got] == want


def test_loop_report(docs, odd_texts):
    got = {r.doc_id: r for r in jobs.loop_report(docs).collect()}
    for d, t in odd_texts.items():
        ws = plain.WORD.findall(t or "")
        found = plain.repeating_passages(ws, 24, 3) if len(ws) < 1000 else []
        kept = [w for i, w in enumerate(ws) if not any(s + q <= i < s + n for s, n, q in found)]
        assert got[d].n_runs == len(found)
        assert got[d].collapsed_sha256 == plain.sha(" ".join(kept))
        assert got[d].runs_sha256 == plain.sha("".join(f"{s},{n},{q}\n" for s, n, q in found))
    assert (got[54].start, got[54].length, got[54].period, got[54].exponent_milli) == (0, 180, 3, 60_000)
    assert got[1].start is None and got[52].period == 6
    assert jobs.loop_report(docs.limit(0)).count() == 0


def test_passage_with_most_repeats_wins(spark):
    # Made-up text: 8 repeats of 3 words, 4 of 6 and again 8 of 3.
    text = " ".join(["a b c"] * 8 + ["x"] + ["d e f g h i"] * 4 + ["y"] + ["j k l"] * 8)
    row = jobs.loop_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 0, 24, 3)


def variants(n: int) -> dict[int, str]:
    """Made-up near copies: each replaces up to 8 of 150 words of one text."""
    r, base = random.Random(8), [f"w{i}" for i in range(150)]
    return {1000 + i: " ".join(r.choice("abcdefgh") if r.random() < i % 5 / 75 else w for w in base) for i in range(n)}


@pytest.mark.parametrize("block", [256, 16])
def test_near_copies(spark, docs, odd_texts, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = odd_texts | variants(120) | {
        2000: "a b c d e f g h i", 2001: "a b c d e f g h j", 2002: "A  b C d\te f g h i", 2003: "a b", 2004: "A b", 2005: "b a"}
    more = docs.unionByName(spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items() if k >= 1000], SCHEMA))
    got = minhash.near_duplicates(more).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain.shingle_components(texts)
    assert len(got) == len(texts)


def test_near_copies_of_odd_rows(spark, docs):
    text = "one two three four five six seven eight nine ten"
    rows = [(None, text), (5, text), (5, text), (5, "quite another text of several words that nobody else has"), (7, text)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_sketch_agreement_follows_similarity():
    r = random.Random(2)
    for n in (7, 60, 3000):
        both = [r.getrandbits(64) for _ in range(n)]
        one, two = (minhash.np.array(both + [r.getrandbits(64) for _ in range(n // 6)], minhash.np.uint64) for _ in range(2))
        rows = minhash.sketches(minhash.np.append(one, two), minhash.np.array([len(one), len(two)]), 800)
        assert (rows != 2**64 - 1).all()
        assert abs((rows[0] == rows[1]).mean() - n / (n + 2 * (n // 6))) < 0.08


@pytest.mark.parametrize("per_pass, leaf", [(256, 32), (2, 2)])
def test_best_documents(spark, docs, odd_texts, monkeypatch, per_pass, leaf):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", per_pass)
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    questions = {"a": odd_texts[10], "b": "river RIVER stone", "c": "unheard-of", "d": "the word", "e": "", "f": "ÉÉ é-word"}
    items = spark.createDataFrame([*questions.items(), ("a", odd_texts[10]), (None, "word"), ("g", None)], "item_id string, text string")
    got = lexical_search.best_documents(docs, items, k=7).orderBy("item_id", "rank").collect()
    want = [(i, *row) for i, q in questions.items() for row in plain.best_documents(odd_texts, q, 7)]
    assert [tuple(r) for r in got] == want
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") != 4, F.col("doc_id")))
    assert 4 not in {r.doc_id for r in lexical_search.best_documents(unnamed, items).collect()}
