"""Document quality by weak supervision, in SQL expressions only.

Each rule looks at one trait of a text and votes good or bad, or abstains. No
rule decides alone: expectation-maximisation over the vote patterns of the whole
corpus estimates how often each rule is right and how many documents are good,
and a document is kept by its posterior probability of being good. There are at
most 3 ** (number of rules) patterns, so each step of the estimation runs on a
table of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.tasks import free_columns, quoted
from trendlift.sources.storage import stage

# Runs of white space, the symbols that are counted, and punctuation that is doubled or stands alone.
SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]+"
NOISE = r"[^\p{L}\p{N}\s]{2,}|(?<!\S)[^\p{L}\p{N}\s](?!\S)"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_POSTERIOR = 0.5
# The estimate stands when no accuracy moves by more than this.
_TOLERANCE = 1e-4
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice, the first occurrence included."""

    def covered(windows: Column) -> Column:
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at"))))

        def positions(s: Column) -> Column:
            same = lambda i, j: F.get(s, i)["window"] == F.get(s, j)["window"]
            found = F.filter(F.transform(s, lambda x, i: F.when(F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), x["at"])), lambda x: x.isNotNull())
            return F.array_sort(found)

        def count(at: Column) -> Column:
            # Each window adds five words, or as many as lie before the next repeated window.
            steps = F.transform(at, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(at, i + 1) - x, F.lit(5))))
            return F.aggregate(steps, F.lit(0).cast("int"), lambda a, b: a + b)

        return _let(_let(order, positions), count)

    def windows(h: Column) -> Column:
        """Hashes of all runs of five, from runs of two and four."""
        pairs = lambda a, b, shift: F.zip_with(a, F.slice(b, F.lit(1 + shift), F.size(b)), lambda x, y: F.xxhash64(x, y))
        fives = _let(_let(pairs(h, h, 1), lambda twos: pairs(twos, twos, 2)), lambda fours: pairs(fours, h, 4))
        return F.slice(fives, F.lit(1), F.size(h) - 4)

    def repeated(h: Column) -> Column:
        found = _let(windows(h), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
        return F.when(F.size(h) < 6, F.lit(0)).otherwise(found)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), repeated)


def text_counts(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` without its text plus the counts that the rules look at.

    n_words and word_chars (characters in words, which are split at ASCII white
    space), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words, and n_capitals, n_letters, n_noise, n_lines. A null text counts as empty.
    """
    value = F.coalesce(F.col(quoted(text)), F.lit(""))
    size = lambda column: F.length(column).cast("bigint")
    count = lambda array: F.size(array).cast("bigint")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = F.filter(F.split(value, SPACE), lambda w: w != "")
    by_word = lambda w: F.struct(
        count(w).alias("n_words"),
        size(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).cast("bigint").alias("n_repeat_words"),
    )
    by_line = lambda x: F.struct(count(x).alias("n_lines"), (count(x) - count(F.array_distinct(x))).alias("n_dup_lines"))
    matches = lambda pattern: size(value) - size(F.regexp_replace(value, pattern, ""))
    traits = ["n_lines", "n_capitals", "n_letters", "n_noise"]
    kept = [c for c in free_columns(docs, [*COUNTS, *traits]) if c != text]
    found = docs.select(
        *[F.col(quoted(c)) for c in kept],
        _let(words, by_word).alias("by word"),
        _let(lines, by_line).alias("by line"),
        matches(SYMBOLS).alias("n_symbols"),
        matches(NOISE).alias("n_noise"),
        matches(r"\p{Lu}+").alias("n_capitals"),
        matches(r"\p{L}+").alias("n_letters"),
    )
    # Written once: whatever reads several of these columns would otherwise count again for each.
    found = stage(found, "counts")
    return found.select("*", "by word.*", "by line.*").drop("by word", "by line")


def rules() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    letters, capitals = share("n_letters", "word_chars"), share("n_capitals", "n_letters")
    return {
        "symbols": vote(F.col("n_symbols") > 0.1 * words, F.col("n_symbols") <= 0.02 * words),
        "letters": vote(letters < 0.75, letters > 0.9),
        "noise": vote(F.col("n_noise") > 0.2 * words, F.col("n_noise") <= 0.05 * words),
        "capitals": vote(capitals > 0.5, capitals < 0.2),
        "word_length": vote((length < 2) | (length > 15), (length > 3) & (length < 10)),
        "repeats": vote(F.col("n_repeat_words") > 0.15 * words, F.col("n_repeat_words") <= 0.05 * words),
        "lines": vote(share("n_dup_lines", "n_lines") > 0.3, share("n_dup_lines", "n_lines") < 0.1),
    }


def _log_odds(votes: list[str], share: float, right: dict[str, tuple[float, float]]) -> Column:
    """Log odds of good from the votes; a rule's bad and good votes have their own accuracy."""
    total = F.lit(math.log(share / (1 - share)))
    for name in votes:
        bad, good = right[name]
        # P(vote | good document) / P(vote | bad document)
        total += F.when(F.col(name) == 1, math.log(good / (1 - bad))).when(F.col(name) == -1, math.log((1 - good) / bad)).otherwise(0.0)
    return total


def estimate(patterns: DataFrame, votes: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of good documents, and per rule how often it is right about bad and about good ones.

    ``patterns`` has one row per combination of votes with its number of
    documents ``n``. Starts from the belief that a bad text breaks every other
    rule and a good text hardly any, so one bad vote alone convicts nobody.
    """
    start = (0.5, 0.98)
    share, right = 0.8, {name: start for name in votes}
    while True:
        good = 1 / (1 + F.exp(-_log_odds(votes, share, right)))
        sums = [F.sum(F.col("n") * good).alias("good"), F.sum("n").alias("all")]
        for name in votes:
            for vote, tag in ((1, "yes"), (-1, "no")):
                sums += [F.sum(F.when(F.col(name) == vote, F.col("n") * good).otherwise(0.0)).alias(f"{name} {tag} good")]
                sums += [F.sum(F.when(F.col(name) == vote, F.col("n") * (1 - good)).otherwise(0.0)).alias(f"{name} {tag} bad")]
        found = patterns.agg(*sums).first()
        if not found["all"]:
            return share, right
        # Prior counts keep every estimate inside (0, 1), and on the side of a rule that informs.
        rate = lambda hit, miss, before: (hit + 20 * before) / (hit + miss + 20)
        new = {}
        for name in votes:
            bad = min(0.99, max(0.05, rate(found[f"{name} no bad"], found[f"{name} yes bad"], start[0])))
            # Both accuracies of a rule that says nothing add up to 1; a weak rule stays just above that.
            new[name] = bad, min(0.999, max(0.51, 1.001 - bad, rate(found[f"{name} yes good"], found[f"{name} no good"], start[1])))
        moved = max(abs(a - b) for name in votes for a, b in zip(new[name], right[name], strict=True))
        share, right = min(0.99, max(0.01, found["good"] / found["all"])), new
        if moved <= _TOLERANCE:
            return share, right


def judge_quality(docs: DataFrame, text: str, min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """``docs`` without its text plus its counts, base_failed, posterior and kept.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words (null and empty
    ones included) and those that repeat themselves in more than
    ``MAX_REPEATED_PERCENT`` percent of their words. They are never kept; other
    documents are kept from ``min_posterior`` on. Input columns named like an
    output column are replaced.
    """
    docs = docs.select(*[F.col(quoted(c)) for c in free_columns(docs, ("base_failed", "posterior", "kept"))])
    by_rule = rules()
    names = [f"vote {name}" for name in by_rule]
    counted = text_counts(docs, text)
    voted = counted.withColumns(dict(zip(names, by_rule.values(), strict=True)))
    patterns = stage(voted.groupBy(*names).agg(F.count("*").alias("n")), "patterns")
    share, right = estimate(patterns, names)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = voted.withColumn("posterior", 1 / (1 + F.exp(-_log_odds(names, share, right)))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= min_posterior)).drop(*names)
