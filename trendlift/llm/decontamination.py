"""Find documents that contain benchmark items, exact or lightly edited.

Each item is cut into windows of at most 16 words and each window gets a
64-bit SimHash of its word pairs. The same windows slide over every document. Two
fingerprints that differ in at most ``RADIUS`` bits agree on at least one of
``RADIUS + 1`` blocks of bits, so looking up each block finds every fingerprint
within the radius. Candidates are then verified exactly: the item's five-word
shingles, rare ones weighing more, must be found in the document at the place
the fingerprint points to.

Items are compared with all documents in batches of bounded size, so neither a
task nor the driver ever holds more than one batch of them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.llm.tasks import in_pieces, quoted, tidy
from trendlift.llm.words import shingles, word_hashes

# Four blocks of 16 bits make a 64-bit fingerprint, so three differing bits leave one block alike.
RADIUS = 3
SHINGLE = 5
MIN_SIMILARITY = 0.8
# Items whose fingerprints are sent to the tasks at once.
ITEMS_AT_ONCE = 20_000
# Words of a document that are fingerprinted at once.
_PIECE = 1 << 16
_BLOCK_BITS = 16
# Words by which a matching passage may be shifted against the item, at least; long items may have more words added.
_SLACK = 3
# Longer windows would each hold one of the edits spread over a long item.
_LONGEST_WINDOW = 16


def _class_of(n_words: int) -> int:
    """Window size for an item: the largest power of two within half of it, but 16 at most.

    One edited word thus spares a window, and so do edits spread over a long item
    as long as it is similar enough: they are 25 words apart on average. Below 8 words a window says little, and items that short match whole or not at all.
    """
    size = min(_LONGEST_WINDOW, 1 << max(0, (n_words // 2).bit_length() - 1))
    return max(size, min(8, n_words))


def _running_bits(words: np.ndarray) -> np.ndarray:
    """Row i: how many of the first i word pairs have each hash bit set."""
    pairs = shingles(words, 2)
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)
    # Sums may wrap around; differences over the few rows of a window stay exact.
    sums = np.zeros((len(pairs) + 1, 64), dtype=np.int16)
    np.cumsum(bits, axis=0, dtype=np.int16, out=sums[1:])
    return sums


def _fingerprints(words: np.ndarray, sums: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of ``width`` words: for each bit, what most of the window's word pairs have.

    A window of one word has no pairs; its fingerprint is the word's own hash.
    """
    if width == 1:
        return words
    width -= 1
    majority = sums[width:] - sums[:-width] > width // 2
    return np.packbits(majority, axis=1).view(np.uint64).ravel()


def _block_values(prints: np.ndarray) -> np.ndarray:
    """Each fingerprint's blocks of bits as bucket numbers; every block has its own range."""
    return prints.view(np.uint16).reshape(-1, RADIUS + 1).astype(np.int64) + (np.arange(RADIUS + 1) << _BLOCK_BITS)


class Index:
    """Fingerprints of the items' windows, found through blocks of bits."""

    def __init__(self, items: list[tuple[int, bytes]]):
        words = [(key, hashes) for key, text in items if len(hashes := word_hashes(text or b""))]
        self.keys = [key for key, _ in words]
        self.sizes = [len(hashes) for _, hashes in words]
        self.ordered = [shingles(hashes, SHINGLE) for _, hashes in words]
        self.shingles = [np.unique(grams) for grams in self.ordered]
        everything = np.concatenate(self.shingles) if words else np.zeros(0, dtype=np.uint64)
        terms, counts = np.unique(everything, return_counts=True)
        rarity = np.log1p(len(words) / counts)
        self.weights = [rarity[np.searchsorted(terms, s)] for s in self.shingles]
        windows: dict[int, list[tuple[int, int, int]]] = {}
        for i, (_, hashes) in enumerate(words):
            width = _class_of(len(hashes))
            prints = _fingerprints(hashes, _running_bits(hashes), width)
            last = len(prints) - 1
            for at in sorted({*range(0, last + 1, max(1, width // 2)), last}):
                windows.setdefault(width, []).append((int(prints[at]), i, at))
        self.classes = {width: self._blocks(found) for width, found in windows.items()}

    @staticmethod
    def _blocks(found: list[tuple[int, int, int]]):
        prints = np.array([p for p, _, _ in found], dtype=np.uint64)
        where = np.array([(i, at) for _, i, at in found], dtype=np.int64)
        # One bucket per block and block value, with the fingerprints that have it.
        buckets = _block_values(prints).ravel()
        order = np.argsort(buckets, kind="stable")
        starts = np.searchsorted(buckets[order], np.arange(((RADIUS + 1) << _BLOCK_BITS) + 1))
        return prints, where, order // (RADIUS + 1), starts, np.diff(starts)

    def near(self, width: int, prints: np.ndarray) -> set[tuple[int, int]]:
        """(item, position of the item's first word) for all document windows within the radius."""
        known, where, entries, starts, sizes = self.classes[width]
        buckets = _block_values(prints).ravel()
        counts = sizes[buckets]
        hit = np.flatnonzero(counts)
        if not len(hit):
            return set()
        counts = counts[hit]
        ends = np.cumsum(counts)
        slots = np.arange(ends[-1]) - np.repeat(ends - counts - starts[buckets[hit]], counts)
        at, entry = np.repeat(hit // (RADIUS + 1), counts), entries[slots]
        close = np.bitwise_count(prints[at] ^ known[entry]) <= RADIUS
        return {(item, position - offset) for position, (item, offset) in zip(at[close].tolist(), where[entry[close]].tolist(), strict=True)}

    def leaks(self, text: bytes) -> list[tuple[int, int, float]]:
        """(item key, first word, similarity) of the best match of each item in a text."""
        words = word_hashes(text)
        best: dict[int, tuple[float, int, int]] = {}
        grams = None
        for start in range(0, len(words), _PIECE):
            piece = words[start : start + _PIECE + max(self.classes, default=0) - 1]
            sums = _running_bits(piece)
            for width in self.classes:
                if len(piece) < width:
                    continue
                for item, first in self.near(width, _fingerprints(piece, sums, width)):
                    if grams is None:
                        grams = shingles(words, min(SHINGLE, len(words)))
                    first += start
                    slack = max(_SLACK, self.sizes[item] // 20)
                    there = grams[max(0, first - slack) : max(0, first + self.sizes[item] - min(SHINGLE, self.sizes[item]) + 1 + slack)]
                    if self.sizes[item] < SHINGLE:
                        there = shingles(words[max(0, first) : first + self.sizes[item]], SHINGLE)
                    weights = self.weights[item]
                    similarity = float(weights[np.isin(self.shingles[item], there)].sum() / weights.sum())
                    if similarity >= MIN_SIMILARITY:
                        # Of neighbouring positions, the one where most shingles are in their place; then the first.
                        ordered, at = self.ordered[item], max(0, first)
                        there = grams[at : at + len(ordered)]
                        in_place = int((there == ordered[: len(there)]).sum())
                        best[item] = max(best.get(item, (0.0, 0, 0)), (similarity, in_place, -at))
        return [(self.keys[item], -first, similarity) for item, (similarity, _, first) in sorted(best.items())]


def find_leaks(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, min_words: int = 1) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first_word, similarity.

    ``similarity`` is the share of the item's weighted five-word shingles found
    in the matching passage, at least ``MIN_SIMILARITY``; ``first_word`` counts
    the document's words from 0. Case (A-Z) does not matter.

    * Null, empty and blank texts, of documents or items, match nothing. Items
      with a null key are left out, and so are documents with a null key.
    * Items of fewer than five words must occur whole. Those of fewer than
      ``min_words`` words are not looked for: a word or two can occur anywhere.
    * Repeated documents give repeated rows; repeated items each give their own,
      and an exact repeat of an item (key and text) counts once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(quoted(key)).cast("bigint").alias("doc_id"), F.col(quoted(text)).cast("binary").alias("text")).dropna()
    wanted = items.select(F.col(quoted(item_key)).cast("bigint").alias("item_id"), F.col(quoted(item_text)).cast("string").alias("text")).dropna().distinct()
    wanted = wanted.where(F.regexp_count("text", F.lit(r"[^ \t-\r]+")) >= min_words).withColumn("text", F.col("text").cast("binary"))
    schema = "doc_id bigint, item_id bigint, first_word bigint, similarity double"
    batches = -(-wanted.count() // ITEMS_AT_ONCE)

    def search(index):
        def run(tables):
            for table in in_pieces(tables):
                found = [(doc, *leak) for doc, value in zip(table.column(0).to_pylist(), table.column(1), strict=True) for leak in index.value.leaks(value.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True) if found else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["doc_id", "item_id", "first_word", "similarity"])

        return run

    parts = []
    for i in range(batches):
        batch = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == i).collect()
        index = spark.sparkContext.broadcast(Index([(row.item_id, bytes(row.text)) for row in batch]))
        parts.append(rows.mapInArrow(tidy(search(index)), schema))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
