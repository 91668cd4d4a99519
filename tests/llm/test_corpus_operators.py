"""The corpus operators against plain versions on small rows that are built
here, with nulls, ties, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import os
import random
from collections import Counter

import plain
import pytest
from pyspark.sql import functions as F

from geoloom.llm import (
    decontamination, likelihood, line_dedup, quality_rules, repeated_text, revisits, simhash, source_mix,
    token_counts, url_reputation)

SCHEMA = "doc_id long, text string, source string, n long, holder string, `a b` int"


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", k, "x", None) for k, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def repeated(docs):
    """``docs`` with one row twice and one without a key."""
    return docs.unionByName(docs.filter("doc_id = 12")).unionByName(docs.filter("doc_id = 13").withColumn("doc_id", F.lit(None).cast("long")))


def by_key(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_text(docs, odd_texts, monkeypatch):
    want = plain.repeated_bytes(odd_texts)
    u = F.col("_unique")
    result = lambda d: by_key(repeated_text.without_repeats(d).select(
        "doc_id", u.n_bytes.alias("n"), (u.n_bytes - F.octet_length(u.kept)).alias("gone"), F.size(u.spans).alias("spans"),
        F.sha2(u.kept, 256).alias("sha")), "n", "gone", "spans", "sha")
    assert result(docs) == want
    monkeypatch.setattr(repeated_text, "CROWD_BYTES", 300)
    assert result(docs) == want
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0
    more = repeated_text.without_repeats(repeated(docs))
    assert more.columns == [*docs.columns, "_unique"] and more.count() == len(odd_texts) + 2
    assert result(repeated(docs).filter("doc_id IS NOT NULL")) == want


def test_shared_lines(docs, odd_texts):
    result = lambda d: by_key(line_dedup.without_shared_lines(d).select(
        "doc_id", "_lines.*"), "n_lines", "n_dropped", "text")
    want = plain.without_shared_lines(odd_texts)
    got = {k: (n, gone, plain.sha(t)) for k, (n, gone, t) in result(docs).items()}
    assert got == want
    again = repeated(docs).filter("doc_id IS NOT NULL")
    assert {k: (n, gone, plain.sha(t)) for k, (n, gone, t) in result(again).items()} == want
    assert line_dedup.without_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0.001, 0.2, 2.0])
def test_line_runs_over_days(spark, scratch, monkeypatch, common):
    """Runs that are merged several times, stored and loaded again hold what a
    count of all lines gives, and common lines are dropped like others."""
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", common)
    r = random.Random(4)
    pairs = {(d, f"line {int(r.paretovariate(0.7)) % 40}") for d in range(300) for _ in range(5)} | {(d, "in every document") for d in range(300)}
    held = {}
    for d, x in pairs:
        held.setdefault(x, set()).add(d)
    frame = spark.createDataFrame([(d, x.encode()) for d, x in pairs], "doc long, line binary").cache()
    runs = line_dedup.LineRuns(4)
    for day in (1, 3, 0, 2, 4):
        runs.add(frame.filter(F.col("doc") % 7 == day))
    assert len(runs.levels) == 3
    runs.save(f"{scratch}/runs")
    later = line_dedup.LineRuns.load(spark, f"{scratch}/runs", 4)
    for day in (6, 5):
        later.add(frame.filter(F.col("doc") % 7 == day))
    got = {bytes(x.line).decode(): x.holder for x in later.shared().collect()}
    assert got == {x: max(docs) for x, docs in held.items() if len(docs) >= 3}
    gone = {(x.doc, bytes(line).decode()) for x in line_dedup.dropped_lines(frame, later.shared()).collect() for line in x.dropped}
    assert gone == {(d, x) for d, x in pairs if x in got and d != got[x]}


def test_columns_with_the_names_of_inner_ones(spark, docs, odd_texts):
    """Columns that are named like an operator's own do no harm."""
    names = "_words _occur _hit hits _drop _every _kept dropped doc line _bytes _spans _doc size c0 c1 _f".split()
    clash = docs.select("doc_id", "text", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    items = spark.createDataFrame([(1, plain_passage(odd_texts))], "item_id long, text string")
    for out in (line_dedup.without_shared_lines(clash), repeated_text.without_repeats(clash), decontamination.with_contamination(clash, items)):
        row = out.filter("doc_id = 10").first()
        assert [row[n] for n in names] == list(range(len(names))) and out.count() == len(odd_texts)


def test_quality_measures(docs, odd_texts):
    got = quality_rules.judged(repeated(docs)).collect()
    want = {k: plain.quality_measures(t) for k, t in odd_texts.items()}
    assert len(got) == len(odd_texts) + 2
    assert all({m: r[m] for m in want[r.doc_id]} == want[r.doc_id] for r in got if r.doc_id is not None)
    assert not any(r.kept for r in got if r.base_failed)
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality_rules.judged(docs).collect() if r.kept}
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_contamination(spark, docs, odd_texts):
    items = [(1, plain_passage(odd_texts)), (2, "two words"), (3, None), (4, "!!"), (2, "two words"), (5, "Never in any of the texts")]
    found = decontamination.with_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r._found.n_words, r._found.n_hit, len(r._found["items"]), plain.sha(",".join(r._found["items"])), r._found.contaminated)
           for r in found.collect()}
    assert got == plain.contamination(odd_texts, items)
    assert found.columns == [*docs.columns, "_found"]
    nothing = decontamination.with_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.filter("_found.n_hit > 0").count() == 0


def plain_passage(texts):
    return " ".join(texts[46].split()[20:80])


def test_near_copies(docs, odd_texts, monkeypatch):
    want = plain.near_copies(odd_texts)
    assert by_key(simhash.near_duplicates(docs), "fingerprint", "component_id") == want
    monkeypatch.setattr(simhash, "CROWD", 1)
    assert by_key(simhash.near_duplicates(docs), "fingerprint", "component_id") == want
    assert simhash.near_duplicates(repeated(docs)).count() == len(odd_texts) + 2
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_source_mix(docs, odd_texts):
    mix = source_mix.Mix(block_words=16)
    plan, taken = source_mix.mixed(docs, mix)
    sizes, source = Counter(), {}
    for r in docs.collect():
        source[r.doc_id] = r.source
        sizes[r.source] += len(plain.WORD.findall(r.text or ""))
    targets, got = plain.source_targets(sizes), Counter()
    for r in taken.collect():
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
        got[source[r.doc_id]] += r.taken
    assert all(abs(got[s] - t) <= 3 * mix.block_words for s, t in targets.items())
    assert sorted(map(tuple, taken.collect())) == sorted(map(tuple, source_mix.mixed(docs, mix)[1].collect()))
    texts = {}
    for r in source_mix.mixed_texts(docs, mix).collect():
        texts.setdefault(r.doc_id, {})[r.first_word] = r.text
    whole = [k for k in texts if sum(len(t.split()) for t in texts[k].values()) == len((odd_texts[k] or "").split())]
    assert whole and all("".join(texts[k][i] for i in sorted(texts[k])) == odd_texts[k].lstrip() for k in whole)
    assert source_mix.mixed(docs.limit(0), mix)[1].count() == 0


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_crowded_fingerprints_are_linked_at_every_distance(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash, "CROWD", 1)
    r = random.Random(bits)
    values = [r.getrandbits(63) for _ in range(20)]
    far = [v ^ sum(1 << b for b in r.sample(range(63), bits + i % 2)) for i, v in enumerate(values)]
    prints = spark.createDataFrame([(v,) for v in values + far], "print long")
    found = {frozenset((x.a, x.b)) for x in simhash.close_pairs(prints, bits).collect()}
    assert found == {frozenset(p) for i, p in enumerate(zip(values, far)) if i % 2 == 0}


def test_small_sources_get_their_share(spark):
    docs = spark.createDataFrame([(i, "word " * n, s) for i, (s, n) in enumerate([("a", 20), ("b", 60), ("c", 1500), ("c", 500), ("d", 0)])],
                                 "doc_id long, text string, source string")
    plan, taken = source_mix.mixed(docs)
    got = {r.doc_id: (r.taken, r.target) for r in taken.collect()}
    assert got[0] == (40, 40) and got[1] == (120, 120) and got[4] == (0, 0)
    assert abs(got[2][0] + got[3][0] - got[2][1]) <= 64
    assert plan.groupBy("source", "slot").agg(F.sum("n_words").alias("n")).filter("n > 128").count() == 0


def test_likelihood_beats_word_counts(spark, docs, odd_texts):
    learn = docs.withColumn("learn", F.col("doc_id") % 5 > 0)
    rows = likelihood.scored(learn, "learn", n_states=3, rounds=3).collect()
    assert len(rows) == len(odd_texts)
    words = {k: plain.WORD.findall((t or "").translate(plain.LOWER)) for k, t in odd_texts.items()}
    known = {w for k, ws in words.items() if k % 5 for w in ws}
    assert all((r.n_tokens, r.n_known) == (len(words[r.doc_id]) + 1, sum(w in known for w in words[r.doc_id]) + 1) for r in rows)
    # A text of this made-up corpus has one of two vocabularies, which single words do not tell.
    mixed = [(i, " ".join(random.Random(i).choices("one two three four".split() if i % 2 else "eins zwei drei vier".split(), k=50))) for i in range(60)]
    mixed = spark.createDataFrame(mixed, "doc_id long, text string").withColumn("learn", F.col("doc_id") < 50)
    held = likelihood.scored(mixed, "learn", n_states=2, rounds=15).filter("NOT learn")
    assert held.filter("score > base_score + 0.25 * n_tokens").count() == 10
    assert likelihood.scored(learn.limit(0), "learn").count() == 0


def test_token_counts_follow_edits(spark, docs, odd_texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks) as f:
        count = token_counts.token_counter(f.read())
    edits = [(10, 2, 5, 3, "xyz  "), (10, 1, 0, 0, "'"), (1, 1, 9, 9, "new"), (53, 1, 70_000, 2000, None), (2, 1, None, None, "a b"), (777, 1, 0, 0, "x")]
    trees = token_counts.token_trees(docs, ranks)
    assert by_key(trees, "n_tokens") == {k: (count([t or ""])[0],) for k, t in odd_texts.items()}
    after = token_counts.recounted(docs, trees, spark.createDataFrame(edits, "doc_id long, step int, start int, removed int, inserted string"), ranks)
    want = {k: t or "" for k, t in odd_texts.items()}
    for key, _, start, removed, inserted in sorted(edits, key=lambda e: e[:2]):
        if key in want:
            a = min(start or 0, len(want[key]))
            want[key] = want[key][:a] + (inserted or "") + want[key][a + (removed or 0):]
    rows = {r.doc_id: r for r in after.collect()}
    assert {k: (r.text, r.n_tokens) for k, r in rows.items()} == {k: (t, count([t])[0]) for k, t in want.items()}
    assert rows[53].n_encoded < 5000 and rows[11].n_encoded == 0


def test_revisits(spark):
    h = lambda **x: [{"name": k.replace("_", "-"), "value": v} for k, v in x.items()]
    rows = [
        (1, "http://Www.Example.org:80/a#x", 100, "response", 200, h(ETag='"1"', Content_Length="9", Age="1")),
        (2, "https://example.org/a", 5000, "revisit", 304, h(etag='W/"1"', Content_Length="0", Age="7", Connection="X-Hop", X_Hop="1")),
        (3, "http://example.org/a", 100, "revisit", 304, h(ETag='"1"')),
        (4, "http://example.org/a", 9000, "response", 200, h(ETag='"2"')),
        (5, "http://example.org/a", 9001, "revisit", 304, h(ETag='"1"')),
        (6, "http://example.org/a", 9001, "revisit", 304, None),
        (7, None, 9001, "revisit", 304, h(ETag='"1"')),
        (8, "http://example.org/a", 9500, "response", 500, h(ETag='"3"')),
        (8, "http://example.org/a", 9600, "revisit", 304, h(Last_Modified="Monday")),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, captured long, type string, status int, headers array<struct<name: string, value: string>>")
    got = {r.record_id: r for r in revisits.resolved(records).collect()}
    assert {k: (r.outcome, r.body_of) for k, r in got.items()} == {
        2: ("resolved", 1), 3: ("unknown", None), 5: ("changed", None), 6: ("resolved", 4), 7: ("unknown", None), 8: ("changed", None)}
    assert {x["name"]: x["value"] for x in got[2].headers} == {"Content-Length": "9", "etag": 'W/"1"', "Age": "7"}
    assert revisits.resolved(records.limit(0)).count() == 0


def test_url_verdicts(spark):
    urls = ["http://good.com/x", "https://A.Bad.com/x?q", "http://x.example.net/en/1", "http://example.net/fr/1", "no url", None, "http://org/fr/#z"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'a.bad' if i % 2 else 'good'}.com/{i}") for i in range(60)]
    labels = spark.createDataFrame([(p, int("good" in u)) for p, u in pages if p >= 100], "page_id long, good int")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    out = url_reputation.judged(spark.createDataFrame(pages, "page_id long, url string"), labels, rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect() if r.page_id < 100}
    assert [got[i] for i in range(5)] == [
        ("good.com", "/x", None, "allow"), ("a.bad.com", "/x", None, "block"), ("x.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/fr/1", "net/", "block"), ("", "", None, got[4][3])]
    assert got[5][:3] == ("", "", None) and got[6] == ("org", "/fr/", "org/fr/", "allow")


@pytest.mark.parametrize("n", [2_500, 250_000])
def test_bad_host_is_blocked_in_any_corpus(spark, n):
    # Made-up hosts that are all alike, nine of ten pages good, and one with 50 bad pages.
    i = F.col("id")
    bad = i < 50
    host = F.when(bad, "bad.org").otherwise(F.concat(F.lit("site"), F.floor(i / 10) % 25, F.lit(".com")))
    pages = spark.range(n).select(i.alias("page_id"), F.concat(F.lit("http://"), host, F.lit("/x")).alias("url"))
    labels = spark.range(n).select(i.alias("page_id"), F.when(bad, 0).otherwise((i % 10 > 0).cast("int")).alias("good"))
    out = url_reputation.judged(pages, labels, {})
    assert [r.host for r in out.filter("verdict = 'block'").select("host").distinct().collect()] == ["bad.org"]
