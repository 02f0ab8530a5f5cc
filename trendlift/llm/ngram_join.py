"""Near-duplicate documents by a grouped prefix join on word n-gram sets.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Sets that similar must share an n-gram among their first few, in any
fixed order, so only these prefixes are joined; an order that puts rare n-grams
first keeps unrelated documents apart. Documents with identical prefixes and set
size form one group, and groups are paired before any member is looked at. Pairs
of members are then narrowed by a bitmap that bounds the difference of two sets
from below, and what remains is verified on the texts themselves.

No step lists all pairs of a large family of copies:

* equal sets are one entry from the start,
* the groups below one n-gram (and the members of one group) are paired within
  random blocks of bounded size first, which already connects a family,
* for n-grams with several blocks, members left outside the largest component
  are then paired with the members of other components. After that no link
  between different components is untested, so the components are exact.

Where many documents stay apart below one n-gram, it is merely a common phrase.
Similar sets share more than one n-gram, so those documents are paired only if
their slightly longer prefixes share a second one as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.components import connected_components, renamed_by_component
from trendlift.llm.tasks import quoted, small_batches, summed_histogram, tidy, with_computed
from trendlift.llm.words import distinct, shingles, word_hashes
from trendlift.sources.storage import stage

# Counters that the rarity order is read from; n-grams that share one count as equally frequent.
_ORDER_BITS = 20
# Sets paired with each other below one n-gram before components are known, about.
_BLOCK = 32
# N-grams kept beyond the prefix, for finding the second one that similar sets share.
_BEYOND = 8
# N-grams by which pairs are recognised that have met before.
_EARLIER = 16
# Bits of the bitmap that bounds the difference of two sets.
_MAP_BITS = 1024
# Flags that tell which documents' texts are needed for verification.
_FLAG_BITS = 20


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _signatures(frequencies, width: int, percent: int):
    """For each text: set size, 128-bit identity of the set, difference bitmap and prefix with ``_BEYOND`` more n-grams."""

    def make():
        counts = frequencies.value

        def sign(texts: pa.Array) -> list:
            out: list[list] = [[], [], [], [], []]
            for value in texts:
                grams = distinct(shingles(word_hashes(value.as_py() or b""), width))
                n = len(grams)
                row = [n, None, None, None, None]
                if n:
                    # Two sums over all n-grams identify a set, whatever their order.
                    sums = np.array([grams.sum(dtype=np.uint64), (grams * (grams >> np.uint64(7))).sum(dtype=np.uint64)])
                    parity = np.bincount(_cells(grams * np.uint64(0x9E3779B97F4A7C15), 10), minlength=_MAP_BITS) & 1
                    keep = n - -(-percent * n // 100) + 1 + _BEYOND
                    ranks = counts[_cells(grams, _ORDER_BITS)]
                    prefix = grams[np.lexsort((grams, ranks))[:keep]]
                    identity = sums.view(np.int64).tolist()
                    row = [n, *identity, np.packbits(parity.astype(np.uint8)).view(np.int64).tolist(), prefix.view(np.int64).tolist()]
                for column, x in zip(out, row, strict=True):
                    column.append(x)
            return out

        return sign

    return make


def _count_grams(width: int):
    def make():
        def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            found = [distinct(shingles(word_hashes(value.as_py()), width)) for value in batch.column(0)]
            if found:
                np.add.at(counts, _cells(np.concatenate(found), _ORDER_BITS), 1)

        return add

    return make


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets, made again from ``texts`` (id, text), reach the threshold."""
    spark = pairs.sparkSession
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    def flag(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64)
        return _cells(ids * np.uint64(0x9E3779B97F4A7C15), _FLAG_BITS)

    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        np.add.at(counts, flag(batch), 1)

    # Flags of fixed size spare most other documents the shuffle; the join below decides.
    wanted = spark.sparkContext.broadcast(summed_histogram(ends, 1 << _FLAG_BITS, lambda: add) > 0)

    def pick(batches):
        for batch in batches:
            yield batch.filter(pa.array(wanted.value[flag(batch)]))

    texts = stage(texts.mapInArrow(tidy(pick), texts.schema).join(ends, "id", "left_semi"), "texts")
    sided = pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text a"}), "a").join(texts.withColumnsRenamed({"id": "b", "text": "text b"}), "b")

    def verify(batches):
        for batch in batches:
            passed = []
            for one, other in zip(batch.column("text a"), batch.column("text b"), strict=True):
                x, y = (distinct(shingles(word_hashes(t.as_py()), width)) for t in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                passed.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    with small_batches(spark):
        return stage(sided.select("a", "b", "text a", "text b").mapInArrow(tidy(verify), "a bigint, b bigint"), "links")


def near_duplicates(docs: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` (from ``key``), n_shingles, component_id, n_copies.

    A document's set holds its distinct runs of ``width`` words (A-Z lower-cased,
    split at ASCII white space), or its whole word sequence when that is shorter.
    Documents link when 100 * intersection >= ``percent`` * union. component_id
    is the smallest key reachable by links, the document's own included, and
    n_copies the number of rows with the same set.

    * Null texts and texts without words have an empty set, link with nothing and
      keep their own key; n_copies is then 1.
    * A null key cannot name a component: such rows take part in nothing and have
      a null component_id. Rows that repeat a key stand for one document.
    * N-grams are compared by 64-bit hashes.
    """
    rows = docs.select(F.col(quoted(key)).cast("bigint").alias("doc_id"), F.col(quoted(text)).cast("binary").alias("text"))
    counts = summed_histogram(rows.where(F.col("text").isNotNull()).select("text"), 1 << _ORDER_BITS, _count_grams(width))
    frequencies = docs.sparkSession.sparkContext.broadcast(counts)
    schema = "n_shingles bigint, sum1 bigint, sum2 bigint, bitmap array<bigint>, prefix array<bigint>"
    signed = stage(with_computed(rows, F.col("text"), schema, _signatures(frequencies, width, percent), drop=["text"]), "signatures")

    identity = ["n_shingles", "sum1", "sum2"]
    whole = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = stage(whole.groupBy(*identity).agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies")), "sets")

    # One group per prefix and size, named after its first set.
    members = whole.withColumnRenamed("doc_id", "id").join(sets, [*identity, "id"], "left_semi").dropDuplicates(["id", *identity])
    members = members.select("id", F.col("n_shingles").alias("n"), "bitmap", F.col("prefix").alias("grams"))
    members = members.withColumn("prefix", F.slice("grams", F.lit(1), _prefix_size(percent)))
    members = stage(members.withColumn("group", F.xxhash64("n", "prefix")), "members")
    groups = stage(members.groupBy("group", "n").agg(F.min("id").alias("head"), F.count("*").alias("size")), "groups")
    postings = members.join(groups.select(F.col("head").alias("id"), "group", "n", "size"), ["id", "group", "n"]).select(F.explode("prefix").alias("gram"), "group", "n", "size")
    shared = postings.groupBy("gram").agg(F.count("*").alias("groups"), F.max("size").alias("largest")).where(F.col("groups") > 1)
    lists = stage(postings.join(shared, "gram"), "lists")

    # Halving keeps the blocks of a short list inside those of a longer one, so lists repeat each other's pairs.
    def block(item, count):
        return F.pmod(F.xxhash64(item, F.lit(7)), F.pow(F.lit(2), F.ceil(F.log2(F.greatest(count / _BLOCK, F.lit(1.0))))).cast("bigint"))

    blocks = lists.select("gram", "group", "n", block(F.col("group"), F.col("groups")).alias("block"))
    others = blocks.withColumnsRenamed({"group": "group b", "n": "n b"})
    near = (F.col("n") * 100 >= F.col("n b") * percent) & ((F.col("n") < F.col("n b")) | ((F.col("n") == F.col("n b")) & (F.col("group") < F.col("group b"))))
    paired = blocks.join(others, ["gram", "block"]).where(near).select("group", F.col("group b")).distinct()
    alone = groups.where(F.col("size") > 1).select("group", F.col("group").alias("group b"))

    # Members of paired groups: each member of one meets one block of the other's members.
    sized = members.join(groups.select("group", "size"), "group").select("group", "size", "id", "n", "bitmap")
    slotted = sized.withColumn("slot", block(F.col("id"), F.col("size")))
    left = slotted.select("group", "slot", F.col("id").alias("a"), F.col("n").alias("n a"), F.col("bitmap").alias("bitmap a"))
    right = sized.select(F.col("group").alias("group b"), F.col("id").alias("b"), F.col("n").alias("n b"), F.col("bitmap").alias("bitmap b"))
    met = paired.unionByName(alone).join(groups.select("group", "size"), "group").join(right, "group b").withColumn("slot", block(F.col("b"), F.col("size")))
    met = met.join(left, ["group", "slot"]).where(F.col("a") != F.col("b"))
    texts = rows.dropna().select(F.col("doc_id").alias("id"), "text")
    links = _verified(stage(_similar(met, percent), "pairs"), texts, width, percent)
    found = stage(connected_components(links), "components")

    # N-grams with more than one block: pair what is still apart.
    long = lists.where((F.col("groups") > _BLOCK) | (F.col("largest") > _BLOCK)).select("gram", "group")
    big = groups.where(F.col("size") > _BLOCK).select(F.col("group").alias("gram"), "group")
    sized = members.select("group", "id", "n").join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = _apart(long.unionByName(big).join(sized, "group").select("gram", F.col("gram").alias("first"), "id", "n", "component"))
    tried = _mere_phrases(_with_seconds(apart.where(F.col("outside") > _BLOCK), members, percent))
    twice = _apart(_by_second_gram(tried))
    fewer = stage(_pairs_of(twice).join(_pairs_of(apart).withColumnRenamed("pairs", "before"), "first").where(F.col("pairs") < F.col("before")).select("first"), "phrases")
    none = tried.select("first").distinct().join(twice, "first", "left_anti")
    fewer = fewer.unionByName(none)
    chosen = apart.join(fewer, "first", "left_anti").unionByName(twice.join(fewer, "first", "left_semi"))
    chosen = stage(chosen.select("gram", "id", "n", "component", "largest"), "chosen")
    # With its other n-grams each row can tell which pairs have met below an earlier one.
    grams = chosen.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("gram")), 1, _EARLIER).alias("earlier"))
    sided = chosen.join(members.select("id", "bitmap").join(grams, "id"), "id")
    late = stage(_similar(_met(sided.withColumn("earlier", F.filter("earlier", lambda g: g < F.col("gram")))), percent), "pairs")
    named = renamed_by_component(sets.withColumn("component_id", F.col("id")), "component_id", found)
    if not late.isEmpty():
        links = _verified(late, texts, width, percent)
        # Whole components are the nodes now, so little is left to connect.
        for end in ("a", "b"):
            links = renamed_by_component(links, end, found)
        named = renamed_by_component(named, "component_id", stage(connected_components(links), "components"))
    named = named.select(*identity, "component_id", "n_copies")
    result = signed.select("doc_id", *identity).join(stage(named, "named"), identity, "left")
    named_rows = F.col("doc_id").isNotNull()
    return result.select("doc_id", "n_shingles", F.when(named_rows, F.coalesce("component_id", "doc_id")).alias("component_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def _prefix_size(percent: int) -> Column:
    """N-grams of a set of ``n`` among which it shares one with every similar set: all but those that may differ, and one."""
    return (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")


def _apart(rows: DataFrame) -> DataFrame:
    """Rows (gram, first, id, n, component) of the n-grams that several components share.

    Adds ``largest``, the component with most rows there, ``outside``, the number of other rows, and ``all``.
    """
    shares = rows.groupBy("gram", "component").agg(F.count("*").alias("rows"))
    most = F.max(F.struct("rows", "component"))
    by_gram = shares.groupBy("gram").agg(most["component"].alias("largest"), (F.sum("rows") - most["rows"]).alias("outside"), F.sum("rows").alias("all"))
    return stage(rows.join(by_gram.where(F.col("outside") > 0), "gram"), "apart")


def _pairs_of(apart: DataFrame) -> DataFrame:
    """How many pairs ``_met`` looks at below each first n-gram, about."""
    return apart.groupBy("first").agg(F.sum(F.when(F.col("component") != F.col("largest"), F.col("all")).otherwise(0)).alias("pairs"))


def _with_seconds(rows: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``rows`` below n-grams, each with the n-grams (``seconds``) that can be the second one shared with a similar set.

    Two sets of one group share their whole prefix (``gram`` is then the group
    and not in the prefix), so for them a further n-gram is looked for. When that
    lies beyond what is kept of a set, or when similar sets need not share it,
    a null stands for the first n-gram alone.
    """
    keep = _prefix_size(percent)
    found = rows.join(members.select("id", "grams", "prefix"), "id")
    at = F.array_position("prefix", F.col("gram")).cast("int")
    shared, at = F.when(at > 0, 1).otherwise(keep), F.when(at > 0, at).otherwise(keep)
    last = keep + shared
    required = F.col("n") - keep + 1
    unknown = (last > keep + _BEYOND) | (required <= shared)
    seconds = F.when(last > keep + _BEYOND, F.array().cast("array<bigint>")).otherwise(F.slice("grams", at + 1, last - at))
    seconds = F.when(unknown, F.array_append(seconds, F.lit(None).cast("bigint"))).otherwise(seconds)
    return stage(found.select("first", "id", "n", "component", seconds.alias("seconds")), "seconds")


def _mere_phrases(rows: DataFrame) -> DataFrame:
    """``rows`` of those first n-grams whose documents are likely to meet less often below a second one.

    Versions of one text share most n-grams, so a second one would only repeat
    their pairs. They are known by the next n-gram of each document: documents
    that agree in it would meet about once for each of their second n-grams.
    """
    agreeing = rows.groupBy("first", F.get("seconds", F.lit(0)).alias("next")).agg(F.count("*").cast("double").alias("rows"), F.sum(F.size("seconds")).alias("seconds"))
    by_first = agreeing.groupBy("first").agg(F.sum(F.col("rows") * F.col("seconds")).alias("meetings"), F.sum("rows").alias("all"))
    return rows.join(by_first.where(F.col("meetings") < F.col("all") * F.col("all")).select("first"), "first", "left_semi")


def _by_second_gram(rows: DataFrame) -> DataFrame:
    """``rows`` moved below each pair of their first n-gram and one of ``seconds``."""
    seconds = rows.select("first", "id", "n", "component", F.explode("seconds").alias("second"))
    return seconds.select(F.xxhash64("first", "second").alias("gram"), "first", "id", "n", "component")


def _met(apart: DataFrame) -> DataFrame:
    """Members of different components below one n-gram, side by side; one of them is outside the n-gram's largest component."""
    sides = [apart.withColumnsRenamed({"id": end, **{c: f"{c} {end}" for c in ("n", "bitmap", "component", "earlier")}}) for end in ("a", "b")]
    one = sides[0].where(F.col("component a") != F.col("largest")).drop("largest")
    # Two outsiders meet twice; one of the two is enough.
    once = (F.col("component b") == F.col("largest")) | (F.col("a") < F.col("b"))
    first = ~F.arrays_overlap("earlier a", "earlier b")
    return one.join(sides[1], "gram").where((F.col("component a") != F.col("component b")) & once & first)


def _similar(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a < b) that sizes and bitmaps do not rule out.

    Each n-gram in only one of two sets flips one bit, so the differing bits
    never exceed the n-grams that differ.
    """
    differing = F.aggregate(F.zip_with("bitmap a", "bitmap b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("n a") + F.col("n b")
    # intersection >= percent / (100 + percent) * total, and the difference is total - 2 * intersection.
    passes = (F.least("n a", "n b") * 100 >= F.greatest("n a", "n b") * percent) & (differing * (100 + percent) <= total * (100 - percent))
    return met.where(passes).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
