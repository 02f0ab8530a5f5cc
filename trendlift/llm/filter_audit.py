"""How text filters interact: what each one removes in every order of applying them.

Every filter keeps posting lists: per part of the corpus and range of document
ids, the sorted ids of the documents that fail it. What a filter removes after
others is its list without the union of theirs. Both are computed by merges
that gallop, which means that the shorter list looks up its ids in the longer
one by binary search. Sizes are then summed over the id ranges. Ranges bound
every list, however large a part is, and no order of filters is ever run on the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.llm.exact_copies import with_copies
from trendlift.llm.tasks import quoted, with_computed
from trendlift.sources.storage import stage

# Document ids that share one set of posting lists, as a power of two.
_RANGE_BITS = 13
FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLLOWING = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character
_SYMBOLS = b"#$%&*|"


def _failures():
    """For each text: bits of the filters A to D that it fails, its digest and its length."""

    def look(texts: pa.Array) -> list:
        rows = []
        for value in texts:
            text = value.as_py() or b""
            words = text.split()
            count = lambda found: len(text) - len(text.translate(None, found))
            short = len(words) < 200
            repetitive = 100 * len(set(words)) < 50 * len(words)
            loud = 100 * count(_CAPITALS) > 2 * (len(text) - count(_FOLLOWING))
            marked = count(_SYMBOLS) > 0
            rows.append((short | repetitive << 1 | loud << 2 | marked << 3, sha256(text).digest(), len(text)))
        return [list(column) for column in zip(*rows, strict=True)] or [[], [], []]

    return look


def document_failures(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """Rows (doc_id, part, fails) where bit i of ``fails`` says that the document fails filter i of ``FILTERS``.

    A: under 200 words. B: fewer than half of the words are distinct. C: capitals
    A-Z make up more than 2% of the characters. D: a symbol of #$%&*| occurs.
    E: a document with a smaller id has the same text. Words are split at ASCII
    white space. Null texts count as empty, null parts as ''.
    """
    rows = docs.select(
        F.col(quoted(key)).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(quoted(part)).cast("string"), F.lit("")).alias("part"),
        F.col(quoted(text)).cast("string").cast("binary").alias("text"),
    ).where(F.col("doc_id").isNotNull())
    looked = with_computed(rows, F.col("text"), "fails int, digest binary, n_bytes int", _failures, drop=["text"])
    repeats = F.when(F.col("doc_id") > F.col("keep_id"), 1 << FILTERS.index("E")).otherwise(0)
    return with_copies(looked).select("doc_id", "part", F.col("fails").bitwiseOR(repeats).alias("fails"))


def posting_lists(failures: DataFrame, marks: dict[str, Column], filters: str = FILTERS) -> DataFrame:
    """Per part and id range: the number of documents and the sorted ids that fail each filter or carry each mark.

    ``failures`` has doc_id, part, fails and the columns that ``marks`` refers
    to. A document in several rows of a part counts once; it fails what any of
    them fails.
    """
    marked = [F.coalesce(F.max(mark), F.lit(False)).alias(name) for name, mark in marks.items()]
    once = failures.groupBy("part", "doc_id").agg(F.bit_or("fails").alias("fails"), *marked)
    ids = lambda fits, name: F.array_sort(F.collect_list(F.when(fits, F.col("doc_id")))).alias(name)
    fails = [ids(F.col("fails").bitwiseAND(1 << i) != 0, name) for i, name in enumerate(filters)]
    return once.groupBy("part", F.shiftright("doc_id", _RANGE_BITS).alias("range")).agg(F.count("*").alias("n"), *fails, *[ids(F.col(m), m) for m in marks])


def _inside(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``others``."""
    if not len(ids) or not len(others):
        return np.zeros(len(ids), dtype=bool)
    if len(ids) > len(others):
        found = np.zeros(len(ids), dtype=bool)
        at = np.searchsorted(ids, others)
        at, others = at[at < len(ids)], others[at < len(ids)]
        found[at[ids[at] == others]] = True
        return found
    at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
    return others[at] == ids


def _union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Both sorted lists as one, each id once."""
    longer, shorter = (ids, others) if len(ids) >= len(others) else (others, ids)
    new = shorter[~_inside(shorter, longer)]
    return np.insert(longer, np.searchsorted(longer, new), new)


def removals(lists: DataFrame, marks: list[str], filters: str = FILTERS) -> DataFrame:
    """Per part, filter and set of filters applied before it (bits ``before``): documents removed, in all and per mark."""
    n = len(filters)
    schema = ", ".join(["part string", "filter int", "before int", "removed bigint", *[f"`{m}` bigint" for m in marks]])
    names = ["part", "filter", "before", "removed", *marks]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                take = lambda name: batch.column(name)[row].values.to_numpy(zero_copy_only=False).astype(np.int64)
                failing, marked = [take(f) for f in filters], [take(m) for m in marks]
                unions = [np.zeros(0, dtype=np.int64)]
                for before in range(1, 1 << n):
                    top = before.bit_length() - 1
                    unions.append(_union(unions[before ^ (1 << top)], failing[top]))
                found = []
                for i in range(n):
                    for before in range(1 << n):
                        if not before >> i & 1:
                            gone = failing[i][~_inside(failing[i], unions[before])]
                            found.append((i, before, len(gone), *[int(_inside(gone, m).sum()) for m in marked]))
                part = pa.array([batch.column("part")[row].as_py()] * len(found), pa.string())
                columns = [pa.array(c, pa.int32() if k < 2 else pa.int64()) for k, c in enumerate(zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([part, *columns], names=names)

    merged = lists.select("part", *filters, *marks).mapInArrow(merge, schema)
    return merged.groupBy("part", "filter", "before").agg(*[F.sum(m).alias(m) for m in ("removed", *marks)])


def audit_orders(lists: DataFrame, marks: list[str], filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step: part, filter_order, step and the counts of that step.

    kept: documents left after the step. removed: gone in it. redundant: failing
    its filter but removed before. unique_fails: failing no other filter.
    <mark>_lost: removed here and carrying the mark. shapley: what the filter
    removes, summed over all orders. The table has n! * n rows per part for n
    filters, so it suits a handful of filters.
    """
    spark, n = lists.sparkSession, len(filters)
    gone = stage(removals(lists, marks, filters), "removals")
    orders = [
        ("".join(filters[i] for i in order), step + 1, i, reduce(int.__or__, (1 << j for j in order[:step]), 0))
        for order in permutations(range(n))
        for step, i in enumerate(order)
    ]
    steps = spark.createDataFrame(orders, "filter_order string, step int, filter int, before int")
    earlier = F.bit_count("before").cast("int")
    # As many orders put exactly the filters in ``before`` first.
    weight = F.get(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), earlier)
    by_filter = gone.groupBy("part", "filter").agg(
        F.max(F.when(earlier == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(earlier == n - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * weight).alias("shapley"),
    )
    sizes = lists.groupBy("part").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    found = gone.join(F.broadcast(steps), ["filter", "before"]).join(by_filter, ["part", "filter"]).join(sizes, "part")
    return found.select(
        "part",
        "filter_order",
        "step",
        (F.col("n") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *[F.col(m).alias(f"{m}_lost") for m in marks],
        "shapley",
    )


def audit_filters(docs: DataFrame, key: str, text: str, part: str, labels: DataFrame) -> DataFrame:
    """The filters of ``document_failures`` audited in every order, per value of ``part``; see ``audit_orders``.

    ``labels`` (doc_id, quality, toxic) says which documents are good (quality 1)
    or toxic (toxic 1); documents without labels are neither. Documents with a
    null key are in no posting list and count nowhere. An empty table gives no rows.
    """
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality", "toxic")
    failures = document_failures(docs, key, text, part).join(known, "doc_id", "left")
    return audit_orders(stage(posting_lists(failures, marks), "postings"), list(marks))
