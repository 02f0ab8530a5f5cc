"""Language identification by Bayesian evidence fusion.

Three kinds of evidence about a document's language are combined:

* its text: a naive Bayes model over character trigrams,
* what is declared about it (a markup ``lang`` attribute, a metadata field) and
  the suffix of its address (``.fr``), each weighed by how well it agrees with
  the texts of the whole corpus,
* its host: the language mix of the host's other documents, smoothed towards
  the mix of the host's domain, which is smoothed towards the whole corpus.

A text in none of the listed languages is told by its trigrams: they are much
rarer in each of the models than those of the texts that the model comes from.

The trigram model and all mixes are grouped sums over every row. Text is read
twice (to fit and to score); everything after that runs on a narrow table
without text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.markup import text_between_tags
from trendlift.llm.tasks import free_columns, quoted, summed_histogram, with_computed
from trendlift.sources.storage import stage

# Hash buckets of the trigram model, per language.
BUCKETS = 1 << 15
# Neighbouring trigrams overlap, so their log-likelihoods count at a third.
TRIGRAM_WEIGHT = 1 / 3
# Documents' worth of the parent's mix that a host or domain starts from.
HOST_STRENGTH = 10.0
DOMAIN_STRENGTH = 50.0
# How probable another language is before the text is read; low, so that a few odd words do not decide.
OTHER_PRIOR = 1e-4
# A document below this posterior probability has no clear language.
MIN_POSTERIOR = 0.5
_CHUNK = 1 << 20

_OUTPUT = ("language", "posterior", "kept")


def _is_letter_table() -> np.ndarray:
    """Lower-case letter for each code point of the basic plane; 32 (a gap) for everything else."""
    points = [ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 32 for c in map(chr, range(0x10000))]
    return np.array(points, dtype=np.uint32)


def _trigrams(text: str, letters: np.ndarray):
    """Bucket numbers of a text's character trigrams, in pieces of bounded size.

    A run of anything but letters counts as one gap, so digits, symbols and
    markup punctuation carry no weight.
    """
    for start in range(0, len(text), _CHUNK):
        piece = text[max(0, start - 2) : start + _CHUNK]
        points = np.frombuffer((" " + piece + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        points = np.where(points < 0x10000, letters[np.minimum(points, 0xFFFF)], points)
        gap = points == 32
        points = points[~(gap & np.roll(gap, 1))] if len(points) > 1 else points
        if len(points) >= 3:
            mixed = (points[:-2] * np.uint32(0x9E3779B1)) ^ (points[1:-1] * np.uint32(0x85EBCA77)) ^ (points[2:] * np.uint32(0xC2B2AE3D))
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield ((mixed ^ (mixed >> np.uint32(13))) % np.uint32(BUCKETS)).astype(np.int64)


def fit_trigrams(docs: DataFrame, text: Column, label: Column, languages: list[str]) -> np.ndarray:
    """Log probability of each trigram bucket in each language, counted over every labelled row.

    Returns an array of shape (buckets, languages). Rows whose label is null or
    not one of ``languages`` do not count.
    """
    rank = {name: i for i, name in enumerate(languages)}

    def make():
        letters = _is_letter_table()

        def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                for found in _trigrams(value.as_py(), letters):
                    counts[rank[name] * BUCKETS : (rank[name] + 1) * BUCKETS] += np.bincount(found, minlength=BUCKETS)

        return add

    labelled = docs.select(text.alias("text"), label.alias("label")).where(F.col("label").isin(languages) & F.col("text").isNotNull())
    counts = summed_histogram(labelled, BUCKETS * len(languages), make).reshape(len(languages), BUCKETS).T
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)).astype(np.float32)


def _text_scores(model: np.ndarray, markup: bool) -> Callable:
    """For each text: its log-likelihood per language, and the log odds that it is in one of them; both null without a letter.

    Another language is taken to score halfway between a language's own texts and
    trigrams drawn at random.
    """
    usual = (np.exp(model, dtype=np.float64) * model).sum(axis=0)
    other = (usual - np.log(BUCKETS)) / 2

    def make():
        letters = _is_letter_table()

        def score(texts: pa.Array) -> list:
            out, known = [], []
            for value in texts:
                text = value.as_py() or ""
                if markup:
                    text = text_between_tags(text)
                total, seen = np.zeros(model.shape[1]), 0
                for found in _trigrams(text, letters):
                    total += model[found].sum(axis=0, dtype=np.float64)
                    seen += len(found)
                out.append((total * TRIGRAM_WEIGHT).tolist() if seen else None)
                known.append(float((total - other * seen).max() * TRIGRAM_WEIGHT - np.log(OTHER_PRIOR)) if seen else None)
            return [out, known]

        return score

    return make


def _normalised(logs: Column) -> Column:
    """Log scores to probabilities that sum to 1."""
    shifted = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda a, b: a + b))


def _mix(rows: DataFrame, keys: list[str], n: int, name: str) -> DataFrame:
    """Per key: the summed language probabilities of its documents, as an array."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("by_text")[i]) for i in range(n)]).alias(name))


def identify_languages(
    docs: DataFrame,
    key: str,
    text: str,
    languages: list[str],
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
    markup: bool = False,
    min_posterior: float = MIN_POSTERIOR,
) -> DataFrame:
    """One row per row of ``docs``: its columns but the text, plus language, posterior and kept.

    ``languages`` lists the languages to tell apart. ``declared``, ``host`` and
    ``suffix`` are columns of ``docs``; a missing one, and a null value in one,
    is no evidence either way. ``markup=True`` skips tags, scripts and styles.

    * A null, empty or letterless text says nothing: the other evidence decides
      alone, and the row is rejected (``kept`` false) because it has no text in
      any language.
    * ``posterior`` is the winner's probability, among the languages listed and
      any other; a text in another language thus has a low one. Ties go to the language named
      first in ``languages``. Below ``min_posterior`` the row is rejected.
    * Repeated rows and repeated keys each get their own result; input columns
      named like an output column are replaced.
    """
    n, nothing = len(languages), F.lit(None).cast("string")
    declared = F.lower(F.substring_index(declared, "-", 1)) if declared is not None else nothing
    model = fit_trigrams(docs, F.col(quoted(text)), declared, languages)
    kept = [c for c in free_columns(docs, _OUTPUT) if c != text]
    names = [f"carried {i}" for i in range(len(kept))]
    facts = docs.select(
        *[F.col(quoted(c)).alias(a) for c, a in zip(kept, names, strict=True)],
        F.col(quoted(text)).alias("text"),
        declared.alias("declared"),
        (F.lower(host) if host is not None else nothing).alias("host"),
        (F.lower(suffix) if suffix is not None else nothing).alias("suffix"),
    )
    scored = with_computed(facts, F.col("text"), "scores array<double>, known double", _text_scores(model, markup), drop=["text"])
    even = F.array(*[F.lit(1.0 / n)] * n)
    scored = scored.withColumn("by_text", F.coalesce(_normalised(F.col("scores")), even))
    scored = scored.withColumn("domain", F.regexp_extract("host", r"([^.]+(?:\.[^.]+)?)$", 1))
    scored = stage(scored, "language")

    # How often each declared value and each suffix goes with each language, and the language mix of
    # hosts, domains and everything: grouped sums, combined before they are shuffled.
    overall = scored.agg(F.array(*[F.sum(F.col("by_text")[i]) for i in range(n)]).alias("mix")).first()["mix"]
    overall = [x or 0.0 for x in overall]
    share = [(x + 1.0) / (sum(overall) + n) for x in overall]
    hosts = stage(_mix(scored.where(F.col("host").isNotNull()), ["host", "domain"], n, "host_mix"), "hosts")
    domains = hosts.groupBy("domain").agg(F.array(*[F.sum(F.col("host_mix")[i]) for i in range(n)]).alias("domain_mix"))
    hosts = stage(hosts.join(domains, "domain").drop("domain"), "hosts")
    fused = scored.join(hosts, "host", "left")
    for fact in ("declared", "suffix"):
        mix = stage(_mix(scored.where(F.col(fact).isNotNull()), [fact], n, f"{fact}_mix"), fact)
        fused = fused.join(mix, fact, "left")

    def evidence(i: int) -> Column:
        """Log of everything known about language ``i``; the row's own share is taken out of each mix."""
        own = F.col("by_text")[i]
        rest = lambda mix: F.greatest(F.coalesce(F.col(mix)[i] - own, F.lit(0.0)), F.lit(0.0))
        size = lambda mix: F.greatest(F.coalesce(F.aggregate(F.col(mix), F.lit(0.0), lambda a, b: a + b) - 1, F.lit(0.0)), F.lit(0.0))
        domain = (rest("domain_mix") + DOMAIN_STRENGTH * share[i]) / (size("domain_mix") + DOMAIN_STRENGTH)
        prior = (rest("host_mix") + HOST_STRENGTH * domain) / (size("host_mix") + HOST_STRENGTH)
        total = F.coalesce(F.col("scores")[i], F.lit(0.0)) + F.log(prior)
        for fact in ("declared", "suffix"):
            agrees = (rest(f"{fact}_mix") + 1.0) / (overall[i] + n)
            total += F.when(F.col(f"{fact}_mix").isNull(), 0.0).otherwise(F.log(agrees))
        return total

    posterior = _normalised(F.col("evidence"))
    fused = fused.withColumn("evidence", F.array(*[evidence(i) for i in range(n)])).withColumn("posterior", posterior)
    best = F.array_max("posterior")
    listed = F.coalesce(1 / (1 + F.exp(-F.col("known"))), F.lit(1.0))
    return fused.select(
        *[F.col(a).alias(c) for c, a in zip(kept, names, strict=True)],
        F.array(*[F.lit(x) for x in languages])[F.array_position("posterior", best).cast("int") - 1].alias("language"),
        (best * listed).alias("posterior"),
        (F.col("scores").isNotNull() & (best * listed >= min_posterior)).alias("kept"),
    )
