"""Draw documents so that the sample resembles a target corpus.

Words and pairs of words are counted in buckets, once over the corpus and once
over the target. A bucket's gain says how much more frequent it is in the
target; a document's weight is the mean gain of its features. Random noise on
top of the weights (the Gumbel trick) makes taking the highest scores the same
as drawing without replacement in proportion to the exponentials of the weights.

The highest scores are found by quickselect over the whole table: random keys
serve as pivots, one aggregation counts the keys before, at and after each, and
the search goes on between the two pivots that enclose the last key to draw.
Only the documents drawn are then sorted and ranked.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trendlift.llm.tasks import quoted, summed_histogram, with_computed
from trendlift.sources.storage import stage

# Random keys that a round of the search compares all others with.
_PIVOTS = 32
# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_TABLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def feature_buckets(text: bytes, buckets: int) -> np.ndarray:
    """Buckets of all words, then of all pairs of neighbouring words joined by a space (CRC-32 of the bytes)."""
    words = text.translate(_TABLE).split()
    ones = list(map(crc32, words))
    twos = map(crc32, words[1:], map(crc32, repeat(b" "), ones))
    return np.array([*ones, *twos], dtype=np.int64) % buckets


def feature_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def make():
        def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            for value in batch.column(0):
                counts += np.bincount(feature_buckets(value.as_py(), buckets), minlength=buckets)

        return add

    texts = docs.select(F.col(quoted(text)).cast("string").cast("binary").alias("text")).dropna()
    return summed_histogram(texts, buckets, make)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: float(t + 1) * (all_corpus + n) / (float(s + 1) * (all_target + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _noise(key: int, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the key and the seed only."""
    h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weighted(docs: DataFrame, key: str, text: str, gains: np.ndarray, seed: int) -> DataFrame:
    """Rows (doc_id, n_features, weight, score); the score of a null key is null."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def make():
        gains = shared.value

        def weigh(rows: pa.Array) -> list:
            found = []
            for key, text in zip(rows.field(0), rows.field(1), strict=True):
                features = feature_buckets(text.as_py() or b"", len(gains))
                weight = int(gains[features].sum()) // len(features) if len(features) else 0
                found.append((len(features), weight, weight + _noise(key.as_py(), seed) if key.is_valid else None))
            return [list(column) for column in zip(*found, strict=True)] or [[], [], []]

        return weigh

    value = F.struct(F.col(quoted(key)).cast("bigint").alias("key"), F.col(quoted(text)).cast("string").cast("binary").alias("text"))
    rows = docs.select(F.col(quoted(key)).cast("bigint").alias("doc_id"), value.alias("value"))
    return with_computed(rows, F.col("value"), "n_features bigint, weight bigint, score bigint", make, drop=["value"])


def nth_key(keys: DataFrame, n: int) -> Row | None:
    """The ``n``-th smallest row of ``keys`` (from 1), or None when there are fewer; columns must not be null.

    Each round compares the keys that are still in question with ``_PIVOTS``
    random ones of them and counts those in each gap between pivots.
    """
    key = F.struct(*keys.columns)
    literal = lambda row: F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, keys.schema, strict=True)])
    rest, seed = keys, 0
    while n > 0:
        pivots = sorted(set(rest.orderBy(F.xxhash64(*keys.columns, F.lit(seed))).limit(_PIVOTS).collect()))
        if not pivots:
            return None
        # Gap 2 * i lies before pivot i, gap 2 * i + 1 is pivot i itself.
        all_pivots = F.array(*[literal(p) for p in pivots])
        gap = 2 * F.size(F.filter(all_pivots, lambda p: p < key)) + F.array_contains(all_pivots, key).cast("int")
        counts = dict(rest.groupBy(gap.alias("gap")).count().collect())
        up_to = np.cumsum([counts.get(i, 0) for i in range(2 * len(pivots) + 1)]).tolist()
        at = bisect_left(up_to, n)
        if at == len(up_to):
            return None
        if at % 2:
            return pivots[at // 2]
        n -= up_to[at - 1] if at else 0
        rest = rest.where(key > literal(pivots[at // 2 - 1])) if at else rest
        rest = rest.where(key < literal(pivots[at // 2])) if at // 2 < len(pivots) else rest
        seed += 1
    return None


def ranked(rows: DataFrame, order: list[str], rank: str) -> DataFrame:
    """``rows`` plus their place (from 1) in ascending ``order``, counted over range partitions instead of in one task."""
    place = stage(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    # The id's upper bits number the partition, the lower 33 count its rows.
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = place.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("start"))
    found = place.withColumn("part", part).join(F.broadcast(starts), "part")
    return found.select(*rows.columns, (F.col("start") + within + 1).alias(rank))


def resample(
    docs: DataFrame, key: str, text: str, target: DataFrame, target_text: str, percent: int = 25, seed: int = 7, min_words: int = 20, buckets: int = 10_000
) -> DataFrame:
    """One row per row of ``docs``: doc_id (from ``key``), n_features, weight, score and rank.

    Features are all words (A-Z lower-cased; letters, digits and everything
    beyond ASCII) and all pairs of neighbours. Of the documents with at least
    ``min_words`` words, ``percent`` percent (rounded down) are drawn: those with
    the highest scores, ties by smaller key. rank numbers them from 1 and is null
    for all others.

    * Null and empty texts have no features, weight 0, and are never drawn.
    * A null key has no score and is never drawn.
    * Rows that repeat both key and score are drawn together, each with a rank of
      its own, so repeats at the very end of the draw can exceed the share.
    """
    gains = bucket_gains(feature_counts(docs, text, buckets), feature_counts(target, target_text, buckets))
    scored = stage(weighted(docs, key, text, gains, seed), "scores")
    eligible = F.coalesce((F.col("n_features") >= 2 * min_words - 1) & F.col("score").isNotNull(), F.lit(False))
    keys = scored.where(eligible).select((-F.col("score")).alias("order"), "doc_id")
    last = nth_key(keys, percent * keys.count() // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("bigint").alias("rank")
    if last is None:
        return scored.select(*columns, unranked)
    lowest, tied = -last["order"], last["doc_id"]
    drawn = eligible & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("doc_id") <= tied)))
    winners = ranked(scored.where(drawn).withColumn("order", -F.col("score")), ["order", "doc_id"], "rank")
    return winners.select(*columns, "rank").unionByName(scored.where(~drawn).select(*columns, unranked))
