"""The corpus pipeline from end to end, and the array helpers behind it."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from geoloom.llm.hidden_markov import HiddenMarkovModel
from geoloom.llm.suffix_array import permuted_common_prefixes, suffix_array
from geoloom.session import read_table, stored


def test_stages_keep_columns(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf001))
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() > n / 2
    assert stored(corpus_pipeline.STAGES[-1][1](spark, docs, sf001)).filter("text <> ''").count() > 0


def test_near_copies_without_id_and_repeated_rows(spark):
    # Made-up documents: two without an id that differ, copies of both kinds and a row that repeats as a whole.
    text = [" ".join(f"word{random.Random(100 * k + i).randrange(999)}" for i in range(80)) for k in range(5)]
    rows = [(None, text[0]), (None, text[1]), (None, text[1]), (7, text[2]), (7, text[2]), (8, text[3]), (9, text[3]), (None, text[3]), (10, text[4])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = stored(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(None, text[0]), (None, text[1]), (7, text[2]), (8, text[3]), (10, text[4])])
    mixed = corpus_pipeline.mix_sources(spark, kept, "").select("doc_id").distinct().collect()
    assert len(mixed) == 5 and {7, 8, 10} < {r.doc_id for r in mixed}


def test_documents_without_id_lose_lines_and_benchmark_items(spark, sf001):
    # Made-up documents without an id: three share a line, one is a benchmark item.
    prose = lambda k: " ".join(f"word{random.Random(50 * k + i).randrange(999)}" for i in range(60))
    item = read_table(spark, sf001, "benchmark").filter("length(text) > 200").first().text
    rows = [(None, f"{prose(k)}\nAll rights reserved by nobody", "s", 90) for k in range(3)] + [(None, item, "s", 90), (4, prose(9), "s", 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    cut = stored(corpus_pipeline.drop_shared_lines(spark, docs, sf001))
    assert sum("rights" in r.text for r in cut.collect()) == 1
    assert item not in {r.text for r in corpus_pipeline.drop_contaminated(spark, cut, sf001).collect()}


def test_suffix_array():
    r = random.Random(1)
    for _ in range(300):
        t = [r.randrange(r.choice([1, 2, 26])) for _ in range(r.randrange(50))] * r.randint(1, 3)
        a = np.array(t, np.uint8)
        order = suffix_array(a)
        assert list(order) == sorted(range(len(t)), key=lambda i: t[i:])
        if t:
            shared = permuted_common_prefixes(a, order)
            same = lambda x, y: sum(1 for _ in itertools.takewhile(lambda p: p[0] == p[1], zip(x, y)))
            assert [shared[i] for i in order[1:]] == [same(t[i:], t[j:]) for i, j in zip(order[1:], order)]


def test_markov_likelihood_is_exact():
    r = np.random.default_rng(0)
    model = HiddenMarkovModel(r.dirichlet(np.ones(3)), r.dirichlet(np.ones(3), 3), r.dirichlet(np.ones(4), 3).T)
    lengths = np.array([3, 1, 5, 2, 5])
    symbols = r.integers(0, 4, lengths.sum()).astype(np.uint16)
    scores = model.log10_likelihood(symbols, lengths)
    for x, score in zip(np.split(symbols, np.cumsum(lengths)[:-1]), scores):
        total = sum(
            model.start[p[0]] * model.emit[x[0], p[0]] * np.prod([model.change[p[i - 1], p[i]] * model.emit[x[i], p[i]] for i in range(1, len(x))])
            for p in itertools.product(range(3), repeat=len(x)))
        assert np.isclose(np.log10(total), score)
    assert np.isclose(model.expected(symbols, lengths)[:3].sum(), len(lengths))
