"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

A text is split by a pattern, and within each piece the adjacent pair of lowest
rank merges first, the leftmost on a tie, until no pair is in the vocabulary.
A segment tree over the piece's byte positions holds the rank of the pair that
starts at each live position; its root is the leftmost minimum. A merge changes
the pairs at two live neighbours and removes one position, so it costs a few
logarithmic updates and a piece of n bytes takes n log n steps, however long.

Most pieces are short words. The trees of all short pieces that a task has not
seen yet are rows of one array, and each step merges one pair in every row.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.llm.tasks import quoted, with_computed

# How texts are split before merging: contractions, words, numbers and other runs with one leading
# space, then white space. White space is Unicode's property, written out.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = rf" ?\p{{L}}++| ?\p{{N}}++|'(?:[stmd]|re|ve|ll)| ?[^{_SPACE}\p{{L}}\p{{N}}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
# Runs of words with single spaces between them: white space and first word, then the others. No piece crosses
# a space between two words, though it may start with that space, so each word can be looked up whole.
_RUN = rf"([{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++)((?: [^{_SPACE}]++)*+)"
_MEMO_WORDS = 400_000
_NONE = 1 << 62
# Pieces up to this many bytes are merged together, and texts of so many characters are encoded at once.
_SHORT = 64
_CHARS_AT_ONCE = 1 << 20


def default_ranks_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece.

    Node values are ``rank * size + position``, so the minimum at the root is
    the leftmost pair of lowest rank.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))

    def update(i: int) -> None:
        """Set the pair that starts at live position ``i`` and repair the path to the root."""
        middle = after[i]
        rank = ranks.get(piece[i : after[middle]]) if middle < n else None
        put(i, _NONE if rank is None else rank * size + i)

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1
            if tree[i] == value:
                break
            tree[i] = value

    while tree[1] < _NONE:
        i = tree[1] % size
        gone = after[i]
        after[i] = after[gone]
        if after[gone] < n:
            before[after[gone]] = i
        put(gone, _NONE)
        update(i)
        if before[i] >= 0:
            update(before[i])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Pairs:
    """Which two tokens merge into which, for arrays of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.keys = np.array(sorted(found), dtype=np.int64)
        self.merged = np.array([found[key] for key in self.keys.tolist()], dtype=np.int64)
        self.bytes = np.array([ranks.get(bytes([i]), -1) for i in range(256)], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, -1 where the two do not merge."""
        if not len(self.keys):
            return np.full(len(left), -1)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)


def merged_together(pieces: list[bytes], pairs: Pairs, size: int) -> list[bytes]:
    """Token ids, as packed 32-bit integers, of many pieces of at most ``size`` bytes (a power of two).

    The same trees as in ``merged``, one per row. Position ``size`` stands for the end of a piece.
    """
    rows = np.arange(len(pieces))
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    letters = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), dtype=np.uint8).reshape(-1, size)
    inside = np.arange(size) < lengths[:, None]
    tokens = np.where(inside, pairs.bytes[letters], -1)
    tree = np.full((len(pieces), 2 * size), _NONE)
    row, at = np.nonzero(inside[:, 1:])
    rank = pairs.ranks(tokens[row, at], tokens[row, at + 1])
    tree[row, size + at] = np.where(rank < 0, _NONE, rank * size + at)
    for level in (1 << k for k in reversed(range(size.bit_length() - 1))):
        np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2], out=tree[:, level : 2 * level])
    after = np.tile(np.arange(1, size + 1), (len(pieces), 1))
    after[rows, lengths - 1] = size
    before = np.tile(np.arange(-1, size), (len(pieces), 1))
    while len(rows := rows[tree[rows, 1] < _NONE]):
        rank, at = np.divmod(tree[rows, 1], size)
        gone = after[rows, at]
        follower, leader = after[rows, gone], before[rows, at]
        after[rows, at], before[rows, follower] = follower, at
        tokens[rows, at], tokens[rows, gone] = rank, -1
        tree[rows, size + gone] = _NONE
        # The pairs that start at the merged token and at the one before it, where there are such.
        for first, second, there in ((at, follower, follower < size), (leader, at, leader >= 0)):
            r, i = rows[there], first[there]
            new = pairs.ranks(tokens[r, i], tokens[r, second[there]])
            tree[r, size + i] = np.where(new < 0, _NONE, new * size + i)
        ended = follower == size
        tree[rows[ended], size + at[ended]] = _NONE
        row, node = np.tile(rows, 3), size + np.concatenate([gone, at, np.maximum(leader, 0)])
        for _ in range(size.bit_length() - 1):
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
    live = tokens >= 0
    ids = tokens[live].astype(np.int32).tobytes()
    ends = np.cumsum(live.sum(axis=1) * 4).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts and remembers the words it has seen, as packed 32-bit token ids.

    Long words are forgotten after each group of texts, all others once there are ``_MEMO_WORDS``.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.pairs = ranks, Pairs(ranks)
        self.pieces = regex.compile(split).findall
        self.runs = regex.compile(_RUN).findall
        # Keys are words that follow a space, without it; a run's start is kept as a space and itself.
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: set[str]) -> dict[str, bytes]:
        """Token ids of each piece."""
        ids: dict[str, bytes] = {}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            encoded = piece.encode()
            if encoded in self.ranks or len(encoded) > _SHORT:
                ids[piece] = array("i", merged(encoded, self.ranks)).tobytes()
            else:
                by_size.setdefault(1 << (len(encoded) - 1).bit_length(), []).append((piece, encoded))
        for size, found in by_size.items():
            ids.update(zip([piece for piece, _ in found], merged_together([encoded for _, encoded in found], self.pairs, size), strict=True))
        return ids

    def words(self, text: str) -> list[str]:
        """The keys of a text's words, in order."""
        found = []
        for start, others in self.runs(text):
            found.append(" " + start)
            if others:
                found += others[1:].split(" ")
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        if len(self.known) >= _MEMO_WORDS:
            self.known.clear()
        words = [self.words(text) for text in texts]
        new = list(set().union(*words).difference(self.known))
        split = [self.pieces(word[1:] if word[0] == " " else " " + word) for word in new]
        ids = self.merge(set().union(*split))
        for word, pieces in zip(new, split, strict=True):
            self.known[word] = ids[pieces[0]] if len(pieces) == 1 else b"".join([ids[piece] for piece in pieces])
        out = [b"".join(map(self.known.__getitem__, keys)) for keys in words]
        for word in new:
            if len(word) > _SHORT:
                del self.known[word]
        return out


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in groups of bounded size; a longer text is a group of its own."""
    group, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        if group and chars + len(text) > _CHARS_AT_ONCE:
            yield group
            group, chars = [], 0
        group.append(text)
        chars += len(text)
    yield group


def encode(docs: DataFrame, text: str, ranks_file: str | None = None, split: str = SPLIT, keep_text: bool = True) -> DataFrame:
    """``docs`` plus ``token_ids`` (array<int>), the ids of each whole text.

    Null and empty texts have no ids. Strings of special tokens are ordinary
    text. ``ranks_file`` must be readable on every machine. An input column
    called ``token_ids`` is replaced. ``keep_text=False`` leaves the text out of
    the result. ``split`` must not match across a space between two words, except
    from that space on.
    """
    path = ranks_file or default_ranks_file()

    def make():
        # Lives as long as its task: what it remembers would otherwise stay in the memory of every Python process.
        encoder = Encoder(read_ranks(path), split)
        return lambda texts: [_lists([packed for group in _groups(texts) for packed in encoder.encode(group)])]

    return with_computed(docs, F.col(quoted(text)), "token_ids array<int>", make, drop=() if keep_text else [text])


def _lists(ids: list[bytes]) -> pa.ListArray:
    """Packed token ids as one list per text."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def _token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Each id's bytes."""
    tokens = np.full(max(ranks.values()) + 1, None, dtype=object)
    tokens[list(ranks.values())] = list(ranks)
    return tokens


def decode(docs: DataFrame, ids: str = "token_ids", ranks_file: str | None = None) -> DataFrame:
    """``docs`` plus ``decoded`` (binary), the bytes that the token ids stand for; null ids give no bytes."""
    path = ranks_file or default_ranks_file()

    def make():
        tokens = _token_table(read_ranks(path))
        return lambda lists: [[b"".join(tokens[value.values.to_numpy(zero_copy_only=False)].tolist()) if value.is_valid else b"" for value in lists]]

    return with_computed(docs, F.col(quoted(ids)), "decoded binary", make)


def encode_checked(docs: DataFrame, text: str, ranks_file: str | None = None, split: str = SPLIT) -> DataFrame:
    """``docs`` without its text plus ``token_ids`` and ``round_trip``: whether the ids, decoded, are the text again.

    Like ``encode`` and ``decode`` one after the other, but each text and its ids stay in one Python process.
    """
    path = ranks_file or default_ranks_file()

    def make():
        encoder = Encoder(read_ranks(path), split)
        tokens = _token_table(encoder.ranks)

        def compute(texts: pa.Array) -> list:
            ids, exact = [], []
            for group in _groups(texts):
                for value, packed in zip(group, encoder.encode(group), strict=True):
                    ids.append(packed)
                    exact.append(b"".join(tokens[np.frombuffer(packed, dtype=np.int32)].tolist()) == value.encode())
            return [_lists(ids), exact]

        return compute

    return with_computed(docs, F.col(quoted(text)), "token_ids array<int>, round_trip boolean", make, drop=[text])


def with_ids_digest(docs: DataFrame, ids: str = "token_ids") -> DataFrame:
    """``docs`` plus ``n_tokens`` and ``ids_sha256``, the hex digest of the ids as little-endian unsigned 32-bit integers."""

    def digest(lists: pa.Array) -> list:
        numbers = [() if value.values is None else value.values.to_numpy(zero_copy_only=False).astype("<u4") for value in lists]
        return [[len(x) for x in numbers], [hashlib.sha256(bytes(memoryview(x).cast("B")) if len(x) else b"").hexdigest() for x in numbers]]

    return with_computed(docs, F.col(quoted(ids)), "n_tokens bigint, ids_sha256 string", lambda: digest)
