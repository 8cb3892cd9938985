"""Document quality by weak supervision.

Simple rules look at a text and vote for good (1) or bad (-1), or abstain
(0).  Nobody labels documents: expectation-maximisation estimates from the
votes alone how often each rule is right and how many documents are good.
A document stays if it is probably good given all votes, so one odd figure
doesn't reject it.

Only SQL functions run on the texts.  The estimation sees no texts, just
the number of documents for each combination of votes.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import free_name, let, save

#: White space that separates words; other characters belong to them.
BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent words of running text in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it with as was on are by this be at or from "
    "der die das und ist von den mit für auf ein eine nicht sich dem des zu "
    "le la les de des et en un une que qui dans pour par sur est au du "
    "el los las y una por con para del se lo al es su como más"
).split()
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(words: Column, size: int) -> Column:
    """Words inside windows of ``size`` words that the text holds twice or more."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))),
    )

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            twin = F.filter(
                rows,
                lambda r, j: F.coalesce(F.get(rows, j + 1)["h"] == r["h"], F.lit(False))
                | F.coalesce(F.get(rows, j - 1)["h"] == r["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(twin, lambda r: r["i"]))

        def total(at: Column) -> Column:
            new = F.transform(at, lambda a, j: F.least(F.lit(size), F.coalesce(F.get(at, j + 1) - a, F.lit(size))))
            return F.aggregate(new, F.lit(0), lambda x, y: x + y)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(ranked, places), total))

    return F.when(F.size(words) <= size, 0).otherwise(let(windows, covered))


def measure(docs: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """``docs`` with one struct column ``prefix`` of figures about each text; null counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, BLANK), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def figures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            _repeat_words(w, 5).cast("bigint").alias("n_repeat_words"),
            F.size(F.array_intersect(w, F.array(*map(F.lit, dict.fromkeys(FUNCTION_WORDS))))).alias("n_function_words"),
            F.size(F.array_distinct(w)).alias("n_distinct"),
            F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_capitals"),
        )

    return docs.withColumn(prefix, let(words, figures))


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote by the figures of ``measure``."""
    n = F.greatest(m["n_words"], F.lit(1))

    def below(value: Column, good: float, bad: float) -> Column:
        return F.when(value > bad, -1).when(value <= good, 1).otherwise(0)

    length = m["word_chars"] / n
    return {
        "length": F.when(m["n_words"] < 10, -1).when(m["n_words"] >= 50, 1).otherwise(0),
        "symbols": below(m["n_symbols"] / n, 0.02, 0.1),
        "word_length": F.when((length < 2.5) | (length > 12), -1).when(length.between(3, 8), 1).otherwise(0),
        "repeated_lines": below(m["n_dup_lines"] / n, 0.002, 0.02),
        "repeated_words": below(m["n_repeat_words"] / n, 0.05, 0.2),
        "function_words": F.when(m["n_function_words"] >= F.least(F.lit(5), F.ceil(n / 12)), 1)
        .when(m["n_function_words"] < F.least(F.lit(5), F.floor(n / 25)), -1)
        .otherwise(0),
        "variety": F.when((m["n_distinct"] / F.sqrt(n.cast("double")) < 2.5) & (n >= 50), -1)
        .when(m["n_distinct"] / F.sqrt(n.cast("double")) >= 3.5, 1)
        .otherwise(0),
        "capitals": below(m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)), 0.15, 0.4),
    }


@dataclass
class VoteModel:
    """The share of good documents, and how often each rule is right about good and about bad ones when it votes."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def probability(self, vote: Column) -> Column:
        """Posterior probability that a document with the votes in struct ``vote`` is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, good in self.on_good.items():
            bad = self.on_bad[rule]
            up, down = math.log(good / (1 - bad)), math.log((1 - good) / bad)
            odds = odds + F.when(vote[rule] == 1, up).when(vote[rule] == -1, down).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(voted: DataFrame, vote_col: str, rules: list[str], max_rounds: int = 100, tolerance: float = 1e-4) -> VoteModel:
    """Estimate a ``VoteModel`` from all documents' votes by expectation-maximisation.

    Rules err independently, and each does better than chance: that tells
    good from bad without labels.  The good share stays between 0.05 and
    0.95.  Rounds end when no estimate moves by more than ``tolerance``, at
    the latest after ``max_rounds``.
    """
    model = VoteModel(0.8, dict.fromkeys(rules, 0.995), dict.fromkeys(rules, 0.25))
    patterns = save(voted.groupBy(vote_col).agg(F.count(F.lit(1)).alias("n")), "vote-patterns").coalesce(1)
    if patterns.isEmpty():
        return model
    n, vote, k = F.col("n"), F.col(vote_col), len(rules)
    for _ in range(max_rounds):
        good = model.probability(vote)
        sums = patterns.agg(
            F.sum(n),
            F.sum(n * good),
            *(F.sum(n * good * (vote[r] == 1).cast("int")) for r in rules),
            *(F.sum(n * good * F.abs(vote[r])) for r in rules),
            *(F.sum(n * (1 - good) * (vote[r] == -1).cast("int")) for r in rules),
            *(F.sum(n * (1 - good) * F.abs(vote[r])) for r in rules),
        ).first()
        right_good, cast_good, right_bad, cast_bad = (sums[2 + i * k : 2 + (i + 1) * k] for i in range(4))
        # one imagined right and wrong vote keep estimates off 0 and 1
        on_good = [min(0.999, (a + 1) / (b + 2)) for a, b in zip(right_good, cast_good)]
        on_bad = [max((a + 1) / (b + 2), 1.01 - g) for a, b, g in zip(right_bad, cast_bad, on_good)]
        new = VoteModel(
            min(0.95, max(0.05, sums[1] / sums[0])), dict(zip(rules, on_good)), dict(zip(rules, (min(0.999, b) for b in on_bad)))
        )
        pairs = [(new.good_share, model.good_share)]
        pairs += [(x[r], y[r]) for x, y in ((new.on_good, model.on_good), (new.on_bad, model.on_bad)) for r in rules]
        model = new
        if max(abs(a - b) for a, b in pairs) <= tolerance:
            return model
    warnings.warn(f"the rules' accuracies still change after {max_rounds} rounds")
    return model


def judge_quality(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of figures and the verdict, and that column's name.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, probability and kept.  Texts of fewer than 10 words, or with
    more than a fifth of their words in repeated passages, fail the base
    check and never stay.  Null texts count as empty.  The table is written
    once with its votes, so texts are measured once.
    """
    figures, vote = free_name(docs, "quality"), free_name(docs, "votes")
    measured = measure(docs, text_col, figures)
    rules = votes(F.col(figures))
    measured = measured.withColumn(vote, F.struct(*(v.cast("int").alias(k) for k, v in rules.items())))
    voted = save(measured, "quality-votes")
    model = fit_votes(voted, vote, list(rules))
    f = F.col(figures)
    failed = (f["n_words"] < 10) | (100 * f["n_repeat_words"] > 20 * f["n_words"])
    good = model.probability(F.col(vote))
    verdict = F.struct(
        *(f[s].alias(s) for s in STATS), failed.alias("base_failed"), good.alias("probability"),
        (~failed & (good >= 0.5)).alias("kept"),
    )
    return voted.withColumn(figures, verdict).drop(vote), figures


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects."""
    judged, figures = judge_quality(docs, text_col)
    return judged.where(F.col(figures)["kept"]).select(*docs.columns)
