"""Document quality by weak supervision.

Cheap rules look at each text and vote that it is good prose (1) or junk
(-1), or abstain (0).  No rule is trusted by itself: expectation-maximisation
estimates, without labels, how often each rule votes which way on good and on
junk texts, and a text is kept when its posterior probability of being good
is high enough.  Rules that are noisy on a corpus thus lose their say there.

Only the number of texts per vote pattern is needed for the fit.  There are
at most ``3 ** len(RULES)`` patterns, whatever the size of the corpus.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm.text import BLANKS, lines, once, words
from geoloom.session import cut_lineage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
VOTES = (-1, 0, 1)

# name: (junk if, good if), over the measures of `with_measures`; neither: abstain.
RULES = {
    "length": ("n_words < 50", "n_words >= 100"),
    "repetition": ("10 * n_repeat_words > 3 * n_words", "20 * n_repeat_words < n_words"),
    "symbols": ("10 * n_symbols > n_words", "100 * n_symbols <= n_words"),
    "letters": ("10 * n_marks > word_chars", "20 * n_marks <= word_chars"),
    "shouting": ("10 * n_capital_pairs > n_words", "n_capital_pairs = 0"),
    "word_length": ("word_chars < 3 * n_words OR word_chars > 14 * n_words",
                    "word_chars BETWEEN 4 * n_words AND 10 * n_words"),
    "punctuation": ("n_stops = 0 OR n_stops > n_words", "n_stops BETWEEN n_words / 50 AND n_words / 3"),
    "duplicate_lines": ("10 * n_dup_lines > 3 * n_lines", "n_dup_lines = 0 AND n_lines > 1"),
}


def repeated_words(ws: Column) -> Column:
    """How many of the words ``ws`` lie in a window of three words that occurs
    more than once among them.

    Equal windows become neighbours once the windows' hashes are sorted.  The
    starts of repeated windows then cover ``min(3, gap to the next start)``
    words each.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(ws) - 3),
        lambda i: F.struct(F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"), i.alias("i")))
    return F.when(F.size(ws) < 4, F.lit(0)).otherwise(_covered(F.sort_array(windows)))


def _covered(windows: Column) -> Column:
    # A one-element array binds the sorted windows to a name, so that they are sorted once.
    def starts(s: Column) -> Column:
        same = F.filter(s, lambda w, j: (w.h == F.get(s, j - 1).h) | (w.h == F.get(s, j + 1).h))
        return F.sort_array(F.transform(same, lambda w: w.i))

    def total(p: Column) -> Column:
        return F.aggregate(
            p, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, i: F.struct((a.n + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a.n)

    return F.get(F.transform(F.transform(F.array(windows), starts), total), F.lit(0))


def with_measures(docs: DataFrame, text: str, carry: list[Column]) -> DataFrame:
    """The ``carry`` columns and the measures of ``text`` that rules judge.

    Null counts as a text without words.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    split = once(t.alias("_text"), words(t).alias("_words"),
                 F.filter(lines(t), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("_lines"))
    read = docs.select(*carry, split)
    count = lambda pattern: F.regexp_count(F.col("_text"), F.lit(pattern)).cast("long")
    return read.select(*read.columns[:len(carry)], once(
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        count("[A-Z]{2}").alias("n_capital_pairs"),
        count("[.,;:!?]").alias("n_stops"),
        count(r"\p{Punct}").alias("n_marks"),
    ))


def base_failed() -> Column:
    """Whether a text is too short or too repetitive to be judged at all."""
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def vote(rule: str) -> Column:
    junk, good = RULES[rule]
    return F.expr(f"CASE WHEN {junk} THEN -1 WHEN {good} THEN 1 ELSE 0 END")


class RuleModel:
    """Estimated share of good texts, and each rule's vote rates on good and
    on junk texts."""

    def __init__(self, prior: float, rates: dict[str, dict[int, tuple[float, float]]]):
        self.prior, self.rates = prior, rates

    def probability(self) -> Column:
        """Posterior probability that a text is good, from its vote columns."""
        odds = F.lit(log(self.prior / (1 - self.prior)))
        for rule, by_vote in self.rates.items():
            r = {v: log(good / junk) for v, (good, junk) in by_vote.items()}
            odds = odds + F.when(F.col(rule) == 1, r[1]).when(F.col(rule) == -1, r[-1]).otherwise(r[0])
        return 1 / (1 + F.exp(-odds))


def fit(measures: DataFrame, max_rounds: int = 25, tolerance: float = 1e-4) -> RuleModel:
    """Estimate a :class:`RuleModel` from the votes on ``measures``.

    It starts from rules that are right more often than wrong, which settles
    which of the two classes is the good one.  One pseudo-vote of each kind
    keeps every rate above zero, and leaves an empty table at the start.
    """
    patterns = cut_lineage(
        measures.select(*[vote(r).alias(r) for r in RULES]).groupBy(*RULES).agg(F.count(F.lit(1)).alias("n"))
        .coalesce(1))
    model = RuleModel(0.7, {r: {-1: (0.1, 0.5), 0: (0.3, 0.3), 1: (0.6, 0.2)} for r in RULES})
    for _ in range(max_rounds):
        good, n = F.col("n") * F.col("p"), F.col("n")
        sums = [F.sum(n).alias("n"), F.sum(good).alias("good")]
        for r in RULES:
            for v in VOTES:
                here = F.when(F.col(r) == v, F.lit(1)).otherwise(F.lit(0))
                sums += [F.sum(good * here).alias(f"good_{r}_{v}"), F.sum(n * here).alias(f"all_{r}_{v}")]
        s = patterns.withColumn("p", model.probability()).agg(*sums).first()
        if not s["n"]:
            break
        n_good, n_junk = s["good"] + 3, s["n"] - s["good"] + 3
        rates = {r: {v: ((s[f"good_{r}_{v}"] + 1) / n_good,
                         (s[f"all_{r}_{v}"] - s[f"good_{r}_{v}"] + 1) / n_junk) for v in VOTES} for r in RULES}
        before, model = model, RuleModel(n_good / (n_good + n_junk), rates)
        if abs(before.prior - model.prior) < tolerance:
            break
    return model


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its key, its measures, ``base_failed``,
    ``probability`` and ``kept``.

    Null, empty and blank texts have no words and fail.  Repeated rows are
    judged alike, and each counts in the fit.  Other columns are ignored.
    """
    measures = cut_lineage(with_measures(docs, text, [F.col(key)]))
    model = fit(measures.filter(~base_failed()))
    return (measures.withColumn("base_failed", base_failed())
            .withColumns({r: vote(r) for r in RULES})
            .withColumn("probability", model.probability()).drop(*RULES)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold)))


def good_documents(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The texts are measured once to fit the rules and once to filter, so they
    need not be shuffled.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    model = fit(with_measures(docs, text, []).filter(~base_failed()))
    voted = with_measures(docs, text, [row]).filter(~base_failed()).withColumns({r: vote(r) for r in RULES})
    return voted.filter(model.probability() >= threshold).select("_row.*")
