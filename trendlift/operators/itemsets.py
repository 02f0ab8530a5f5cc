"""Label combinations on images: co-occurring pairs, frequent itemsets,
association rules, closed itemsets and itemsets scored as trends.

An image's item set is the distinct 'TYPE:LABEL_NAME' strings of its labelled
rows with a type and a non-empty label. Frequent itemsets are counted one size
after the other, from bitmaps that say which images hold an item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.columns import is_valid_item, item_name
from trendlift.sources.storage import stage

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3
# Candidates looked up at once in a batch of images.
_AT_ONCE = 256


def image_item_sets(labelled: DataFrame) -> DataFrame:
    """(IMAGE_ID, AUTHORID, items): one row per distinct labelled image; items may be empty."""
    item = F.when(is_valid_item(), item_name())
    per_image = labelled.groupBy("IMAGE_ID").agg(
        F.first("AUTHORID").alias("AUTHORID"),
        F.sort_array(F.collect_set(item)).alias("items"),
    )
    return per_image


def label_cooccurrence_pairs(labelled: DataFrame) -> DataFrame:
    """(item_a, item_b, n_images, n_authors) for every pair of items seen together on an image.

    Each image lists the pairs of its distinct items (an image carries a
    handful of labels, so a handful of pairs), and one aggregation counts the
    images per pair and, in its two-phase distinct step, the authors. Both
    phases combine map-side, so a popular pair never gathers raw rows.
    """
    sets = image_item_sets(labelled)
    pairs = sets.select("AUTHORID", F.explode(_pairs_of("items")).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b")).agg(
        F.count(F.lit(1)).alias("n_images"), F.count_distinct("AUTHORID").alias("n_authors")
    )


def _pairs_of(arr: str):
    """Ordered pairs (a < b) of one image's distinct items, given in order (an image holds a few labels)."""
    rest = lambda i: F.slice(F.col(arr), i + 2, F.size(F.col(arr)))
    return F.flatten(F.transform(F.col(arr), lambda x, i: F.transform(rest(i), lambda y: F.struct(x.alias("a"), y.alias("b")))))


def _staged_sets(labelled: DataFrame) -> DataFrame:
    """The images' item sets, written once: counting passes over them for each size of set."""
    return stage(image_item_sets(labelled).select("AUTHORID", "items"), "item-sets")


def _longer(frequent: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one item more that can be frequent: those whose parts with one item less all are."""
    known = set(frequent)
    found = []
    for _, same_start in groupby(sorted(known), key=lambda items: items[:-1]):
        for a, b in combinations(same_start, 2):
            longer = (*a, b[-1])
            if all(part in known for part in combinations(longer, len(a))):
                found.append(longer)
    return found


def _images_per_item(lists: pa.Array, items: Sequence[str]) -> np.ndarray:
    """For each item a row of bits, one bit per item set of ``lists``, that says which sets hold it."""
    flat = lists.flatten()
    place = pc.index_in(flat, value_set=pa.array(items, flat.type))
    image = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    known = place.is_valid().to_numpy(zero_copy_only=False)
    # Whole 64-bit words, of which the last one is padded with zeros.
    held = np.zeros((len(items), -(-len(lists) // 64) * 64), dtype=bool)
    held[place.drop_null().to_numpy(zero_copy_only=False), image[known]] = True
    return np.packbits(held, axis=1).view(np.uint64)


def _counted(sets: DataFrame, items: Sequence[str], candidates: Sequence[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """On how many of the item sets each candidate (places in ``items``) is found whole."""
    sought = sets.sparkSession.sparkContext.broadcast(np.array(candidates))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sought.value
        counts = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            held = _images_per_item(batch.column(0), items)
            for start in range(0, len(wanted), _AT_ONCE):
                together = np.bitwise_and.reduce(held[wanted[start : start + _AT_ONCE]], axis=1)
                counts[start : start + _AT_ONCE] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["candidate", "freq"])

    counts = sets.select("items").mapInArrow(count, "candidate bigint, freq bigint").groupBy("candidate").agg(F.sum("freq").alias("freq"))
    return {candidates[row.candidate]: row.freq for row in counts.collect()}


def _frequent(sets: DataFrame, min_support: float) -> DataFrame:
    """(items, freq, support) of every set on at least ``min_support`` of the images in ``sets``.

    As every part of a frequent set is frequent, only sets made of frequent ones
    are counted, one size after the other. Each size is one pass over the images,
    and a task returns one number per candidate. Candidates and frequent sets are
    few: an image with k labels holds 2**k sets, and each frequent one needs
    ``min_support`` of the images, however many images there are.
    """
    n = sets.count()
    single = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    single = {row["item"]: row.freq for row in single.where(F.col("freq") / F.lit(n) >= min_support).collect()}
    items = sorted(single)
    level = {(i,): single[item] for i, item in enumerate(items)}
    found = dict(level)
    while candidates := _longer(level):
        level = {places: freq for places, freq in _counted(sets, items, candidates).items() if freq / n >= min_support}
        found |= level
    rows = [([items[i] for i in places], freq, freq / n) for places, freq in found.items()]
    return sets.sparkSession.createDataFrame(rows, "items array<string>, freq bigint, support double")


def frequent_label_itemsets(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(items, freq, support) for every item set on at least ``min_support`` of the images."""
    return _frequent(_staged_sets(labelled), min_support)


def label_association_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) with one-item consequents."""
    sets = _staged_sets(labelled)
    n = sets.count()
    frequent = _frequent(sets, min_support)
    single = frequent.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_y")
    )
    sets_ = frequent.where(F.size("items") >= 2)
    rules = sets_.select(
        "items", "freq", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_sort(F.array_remove("items", F.col("consequent"))))
    ante = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    scored = (
        rules.join(ante, on="antecedent")
        .join(single, on="consequent")
        .withColumn("confidence", F.col("freq") / F.col("freq_x"))
        .where(F.col("confidence") >= min_confidence)
    )
    return scored.select(
        "antecedent",
        "consequent",
        (F.col("freq") / n).alias("support"),
        "confidence",
        (F.col("confidence") / (F.col("freq_y") / n)).alias("lift"),
    )


def closed_label_itemsets(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent item sets that no proper superset matches in frequency.

    A set is not closed exactly when some superset with one more item has
    the same frequency, so each set is compared with the sets one item
    larger: every set of size k+1 names its k+1 subsets by dropping one item.
    """
    frequent = frequent_label_itemsets(labelled, min_support)
    subsets = frequent.where(F.size("items") >= 2).select(
        F.col("freq"), F.explode("items").alias("drop"), "items"
    ).select(F.array_remove("items", F.col("drop")).alias("items"), "freq")
    covered = subsets.select("items", "freq").distinct()
    return frequent.join(covered, on=["items", "freq"], how="left_anti")


def prefix_tree(sets: Iterable[Sequence[str]]) -> dict:
    """Sorted item sets as a tree: item -> (the set that ends here or None, tree of the items after it)."""
    tree: dict = {}
    for items in sets:
        below = tree
        for item in items[:-1]:
            below = below.setdefault(item, [None, {}])[1]
        below.setdefault(items[-1], [None, {}])[0] = " & ".join(items)
    return tree


def sets_within(items: Sequence[str], tree: dict) -> list[str]:
    """Names of the tree's sets whose items are all among the sorted ``items``."""
    found = []
    for i, item in enumerate(items):
        if item in tree:
            name, below = tree[item]
            found += [name] if name else []
            found += sets_within(items[i + 1 :], below) if below else []
    return found


def itemset_cohorts(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(trend_name, AUTHORID): authors with an image holding every item of a frequent multi-item set.

    The frequent sets travel to every task as a prefix tree, which each image's
    item set walks. Their number does not grow with the data:
    an image with k labels holds 2**k sets, and each frequent one needs
    ``min_support`` of the images, so there are at most mean(2**k) / min_support.
    """
    sets = _staged_sets(labelled)
    frequent = _frequent(sets, min_support).where(F.size("items") >= 2)
    tree = labelled.sparkSession.sparkContext.broadcast(prefix_tree(row["items"] for row in frequent.select("items").collect()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=1 << 16)(lambda items: sets_within(items, tree.value))
        for batch in batches:
            names = [known(tuple(items)) for items in batch.column("items").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.list_(pa.string())), batch.column("AUTHORID")], names=["trend_names", "AUTHORID"])

    held = sets.where(F.size("items") >= 2).select("AUTHORID", "items").mapInArrow(walk, "trend_names array<string>, AUTHORID bigint")
    return held.select(F.explode("trend_names").alias("trend_name"), "AUTHORID").distinct()
