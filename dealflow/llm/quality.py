"""Quality rules as weak supervision.

Every rule looks at one measure of a text and votes, for *good* or for *bad*, or
abstains. Expectation-maximisation estimates from the votes alone how often each
rule is right and how many texts are good. A text stays if it is probably good
given all its votes: one vote for bad cannot drop a text that several rules find
good, as it would if every rule had to pass.

Only DataFrame functions are used. The votes of a corpus of any size boil down
to one row per combination of votes, at most 2 to the number of rules, and each
step of the estimation is one aggregate over those rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.common import bind, stored
from dealflow.sources.tables import read_table

GAP = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"\p{Ll}[.?!](?=\s|$)"
# End of a word in lower case, with at most one punctuation mark.
PLAIN_END = r"\p{Ll}[.,;:?!]?(?=\s|$)"
# Different words are counted within so many words, because their share falls with the length of a text.
STRETCH = 100

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Casts ``vote`` (good or bad) where ``value`` is at least ``least``, and abstains elsewhere.

    ``belief`` is how often its author expects it to be right when it votes.
    """

    name: str
    vote: str
    value: Column
    least: float
    belief: float = 0.9

    def cast(self) -> Column:
        return (self.value >= self.least).cast("int")


def _per(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def default_rules() -> list[Rule]:
    """Rules for prose in languages that put spaces between words."""
    return [
        Rule("symbols", "bad", _per("n_symbols", "n_words"), 0.1),
        Rule("many symbols", "bad", _per("n_symbols", "n_words"), 0.4),
        Rule("few plain words", "bad", 1 - _per("n_plain_words", "n_words"), 0.3),
        Rule("capitals", "bad", _per("n_capitals", "word_chars"), 0.4),
        Rule("repeated windows", "bad", _per("n_repeat_words", "n_words"), 0.5),
        Rule("repeated lines", "bad", _per("n_dup_lines", "n_lines"), 0.6),
        Rule("few different words", "bad", 1 - _per("n_distinct_words", "n_words"), 0.85),
        Rule("long words", "bad", _per("word_chars", "n_words"), 12.0),
        Rule("sentences", "good", _per("n_sentences", "n_words"), 0.02, belief=0.8),
        Rule("short words", "good", _per("n_short_words", "n_words"), 0.15, belief=0.8),
        Rule("plain words", "good", _per("n_plain_words", "n_words"), 0.7, belief=0.8),
        # Votes on every text, so that it is right as often as texts are good.
        Rule("share of good texts", "good", F.lit(1), 1, belief=0.5),
    ]


def _repeat_words(words: Column) -> Column:
    """Words in windows of three that occur at least twice, the first occurrence included."""
    n = F.size(words)
    windows = F.when(
        n >= 3,
        F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            last = F.size(s) - 1
            same = F.filter(
                s,
                lambda x, k: ((k > 0) & (s[F.greatest(k - 1, F.lit(0))]["h"] == x["h"]))
                | ((k < last) & (s[F.least(k + 1, last)]["h"] == x["h"])),
            )
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def width(at: Column) -> Column:
            last = F.size(at) - 1
            own = F.transform(
                at, lambda p, k: F.when(k == last, 3).otherwise(F.least(F.lit(3), at[F.least(k + 1, last)] - p))
            )
            return F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)

        counted = bind(bind(pairs, repeated), width)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(counted)

    return bind(windows, covered)


def _distinct_words(words: Column) -> Column:
    """Different words of each stretch of ``STRETCH`` words, added up."""
    stretches = F.sequence(F.lit(0), F.floor(F.size(words) / STRETCH).cast("int"))
    own = F.transform(stretches, lambda i: F.size(F.array_distinct(F.slice(words, i * STRETCH + 1, STRETCH))))
    return F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)


def measures(text: Column) -> Column:
    """A struct of counts over one whole text; a NULL text counts as empty."""

    def count(t: Column) -> Column:
        def of_words(words: Column) -> Column:
            lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(IN_WORD))
            return bind(
                lines,
                lambda ls: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    F.regexp_count(t, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                    (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                    _repeat_words(words).alias("n_repeat_words"),
                    F.regexp_count(t, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                    _distinct_words(words).alias("n_distinct_words"),
                    F.size(F.filter(words, lambda w: F.length(w) <= 3)).cast("long").alias("n_short_words"),
                    F.regexp_count(t, F.lit(PLAIN_END)).cast("long").alias("n_plain_words"),
                    F.size(ls).cast("long").alias("n_lines"),
                    F.regexp_count(t, F.lit(SENTENCE_END)).cast("long").alias("n_sentences"),
                ),
            )

        return bind(F.array_remove(F.split(t, GAP, -1), ""), of_words)

    return bind(F.coalesce(text, F.lit("")), count)


def base_failed() -> Column:
    """Too short, or mostly repeated windows: no vote can save such a text."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def good_probability(rules: list[Rule], accuracy: list[float], votes: list[Column]) -> Column:
    """Posterior probability that a text with these votes is good; who abstains says nothing."""
    odds = F.lit(0.0)
    for rule, a, vote in zip(rules, accuracy, votes):
        odds = odds + vote * math.log(a / (1 - a)) * (1 if rule.vote == "good" else -1)
    return 1 / (1 + F.exp(-odds))


def fit_accuracies(
    measured: DataFrame, rules: list[Rule], max_steps: int = 100, tolerance: float = 1e-4
) -> list[float]:
    """Estimate how often each rule is right when it votes, from the votes on all rows of ``measured``.

    A rule that agrees with the others gains accuracy, one that contradicts them
    loses it. The belief in a rule weighs as much as its observed votes: without
    it, the two classes could settle on any split of the corpus, such as long
    and short texts. A rule that never votes keeps its belief.
    """
    cols = [f"v{i}" for i in range(len(rules))]
    votes = measured.select(*[r.cast().alias(c) for r, c in zip(rules, cols)])
    patterns = stored(votes.groupBy(*cols).agg(F.count("*").alias("n")).coalesce(1), "quality_votes")
    accuracy = [r.belief for r in rules]
    for _ in range(max_steps):
        p = good_probability(rules, accuracy, [F.col(c) for c in cols])
        right = [F.col("p") if r.vote == "good" else 1 - F.col("p") for r in rules]
        sums = [F.sum(F.col("n") * F.col(c)) for c in cols]
        sums += [F.sum(F.col("n") * F.col(c) * x) for c, x in zip(cols, right)]
        row = patterns.withColumn("p", p).agg(*sums).first()
        cast, agreed = row[: len(rules)], row[len(rules) :]
        new = [(r.belief + x / n) / 2 if n else r.belief for r, n, x in zip(rules, cast, agreed)]
        moved = max(abs(a - b) for a, b in zip(accuracy, new))
        accuracy = new
        if moved <= tolerance:
            break
    return accuracy


def judged(measured: DataFrame, rules: list[Rule], accuracy: list[float], threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept`` to measured texts."""
    probability = good_probability(rules, accuracy, [r.cast() for r in rules])
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("good_probability", probability)
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules accept, with their own columns.

    Texts are measured once for the estimation and once more for the decision:
    that costs less than storing or shuffling them. Repeated rows are judged
    alike; NULL and empty texts go.
    """
    rules = default_rules()
    accuracy = fit_accuracies(docs.select(measures(F.col("text")).alias("m")).select("m.*"), rules)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("text").alias("_text"))
    measured = whole.withColumn("_m", measures(F.col("_text"))).select("_row", "_m.*")
    return judged(measured, rules, accuracy).filter("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document, to see what a filter would drop and why."""
    docs = read_table(spark, sf_dir, "documents")
    rules = default_rules()
    measured = stored(docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*"), "quality")
    out = judged(measured, rules, fit_accuracies(measured, rules))
    return out.select("doc_id", *MEASURES, "base_failed", "kept", "good_probability")
