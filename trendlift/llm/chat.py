"""Chat formatting with token-aligned loss masks.

A conversation is rendered once as a whole and encoded once, with the character
offsets of every token. The spans of the assistant's texts and the tokens are
both sorted, so binary search finds the tokens of each span. Control strings of
common chat formats inside a text are escaped with a backslash, so a text can
never open or close a turn, and ``read_turns`` gives every text back unchanged.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.llm.tasks import in_pieces, quoted

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat formats use to mark turns.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"
_ANY = "|".join(map(re.escape, CONTROLS))
# A control string with any backslashes before it; one more escapes it, one less restores it.
_PLAIN = re.compile(rf"(?=\\*(?:{_ANY}))(?<!\\)")
_ESCAPED = re.compile(rf"(?<!\\)\\(?=\\*(?:{_ANY}))")
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?)\n{re.escape(END)}\n", re.S)


def default_tokenizer_file() -> str:
    """The English byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def escape(text: str) -> str:
    return _PLAIN.sub(lambda _: "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the character spans of the texts to train on."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_role_line(role)}\n", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, f"\n{END}\n"]
        at += len(head) + len(body) + len(END) + 2
    return "".join(pieces), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def masked_pieces(spans: list[tuple[int, int]], offsets: np.ndarray) -> tuple[list[int], list[tuple[int, int]]]:
    """Tokens that carry loss, and for each span the stretch of it that they cover.

    ``offsets`` holds each token's first character and end. Tokens that share a
    character (one character in several tokens) all belong to it.
    """
    tokens, covered = [], []
    for start, end in spans:
        first = int(np.searchsorted(offsets[:, 1], start, side="right"))
        last = int(np.searchsorted(offsets[:, 0], end, side="left"))
        if first < last and start < end:
            tokens += range(first, last)
            covered.append((max(start, int(offsets[first, 0])), min(end, int(offsets[last - 1, 1]))))
    return tokens, covered


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_conversations(turns: DataFrame, key: str, order: str, role: str, text: str, tokenizer_file: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, token_ids, loss_tokens, loss_spans.

    ``loss_tokens`` are positions in ``token_ids``; ``loss_spans`` are the
    characters of ``formatted`` under the loss mask, one (start, end) per
    non-empty assistant text. A token that also covers a turn mark's edge counts,
    but only its part inside the text is in the span.

    Turns go by ``order``, nulls first, then role and text; repeated rows are
    turns of their own. Null roles and texts are empty. Rows with a null key form
    one conversation. A conversation is one string, so it must fit in a task.
    """
    path = tokenizer_file or default_tokenizer_file()
    turn = F.struct(F.col(quoted(order)).alias("order"), *[F.coalesce(F.col(quoted(c)), F.lit("")).alias(a) for c, a in ((role, "role"), (text, "text"))])
    grouped = turns.groupBy(F.col(quoted(key)).cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = "conv_id bigint, formatted string, token_ids array<int>, loss_tokens array<int>, loss_spans array<array<int>>"
    kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32())))

    def run(batches):
        tokenizer = _tokenizer(path)
        for batch in in_pieces(batches):
            rows = []
            for conversation, said in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                formatted, spans = render([(x["role"], x["text"]) for x in said])
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)
                rows.append((conversation, formatted, encoded.ids, *masked_pieces(spans, offsets)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["conv_id", "formatted", "token_ids", "loss_tokens", "loss_spans"])

    return grouped.mapInArrow(run, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back: turns, and the text under the loss mask.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line feed), loss_chars, loss_sha256 (unescaped text under the
    mask), formatted_chars and n_tokens.
    """
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_tokens bigint"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            rows = []
            for conversation, text, spans, n_tokens in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in spans)
                rows.append((conversation, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text), n_tokens))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names)

    return formatted.select("conv_id", "formatted", "loss_spans", F.size("token_ids").cast("bigint")).mapInArrow(run, schema)
