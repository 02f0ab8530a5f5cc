"""Secret scanning with multipart credential linking.

Some strings are secrets by their form alone: an assignment to a password-like
name, a cloud access key, a long run of hex digits. Others mean little alone:
a user name, a short random value, a service address. Those weak candidates are
reported only when complementary parts of one credential (identifier, secret,
endpoint) stand close together in one text.

The parts of a text are linked by an interval join: each candidate's
surroundings are matched with the sorted positions of the other parts by binary
search, so a text with very many candidates costs n log n, not all pairs.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.tasks import quoted, with_computed

# Characters between two parts of one credential, at most.
SCOPE = 200
PLACEHOLDER = "[secret]"

# Kinds that are secrets by their form. The patterns' own letters match in either case, ASCII only.
ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
STRONG = ("assign", "access", "hex")
# Weak parts by role. Each needs a part of another role nearby.
WEAK = {
    "identifier": re.compile(r"""(?ia)\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}"""),
    "secret": re.compile(r"""(?ia)\b(?:pass|pwd|pin|auth|private_?key|client_?key|credential)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}"""),
    "endpoint": re.compile(r"""(?ia)\b(?:(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[a-z0-9.-]{4,}|(?:https?|jdbc:[a-z0-9]+|ftp|amqp|redis)://[^\s"'<>]+)"""),
}
# Role that each strong kind plays for the weak parts around it.
_ROLE = {"assign": "secret", "access": "identifier", "hex": "secret"}


def strong_spans(text: str) -> list[tuple[int, int, str]]:
    """Secrets by form: (start, end, kind) by start, then kind in the order of ``STRONG``."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    found.sort(key=lambda x: (x[0], x[2]))
    return [(start, end, STRONG[kind]) for start, end, kind in found]


def linked_spans(text: str, strong: list[tuple[int, int, str]], scope: int = SCOPE) -> list[tuple[int, int, str]]:
    """Weak candidates within ``scope`` characters of a part of a complementary role.

    An endpoint and an identifier alone are public facts, so one of the parts
    that meet must be a secret. Candidates inside a strong span are left out.
    """
    strong_starts = [start for start, _, _ in strong]
    reach, far = [], 0
    for _, end, _ in strong:
        far = max(far, end)
        reach.append(far)

    def covered(start: int, end: int) -> bool:
        i = bisect_left(strong_starts, end)
        return i > 0 and reach[i - 1] > start

    weak = [(m.start(), m.end(), role) for role, pattern in WEAK.items() for m in pattern.finditer(text) if not covered(m.start(), m.end())]
    if not weak:
        return []
    parts: dict[str, list[tuple[int, int]]] = {"identifier": [], "secret": [], "endpoint": []}
    for start, end, kind in strong:
        parts[_ROLE[kind]].append((start, end))
    for start, end, role in weak:
        parts[role].append((start, end))
    starts = {role: sorted(start for start, _ in spans) for role, spans in parts.items()}
    ends = {role: sorted(end for _, end in spans) for role, spans in parts.items()}

    def near(role: str, start: int, end: int) -> bool:
        """Some part of ``role`` overlaps [start - scope, end + scope]: starts before its end, minus those over before its start."""
        return bisect_right(starts[role], end + scope) > bisect_left(ends[role], start - scope)

    others = {"identifier": ("secret",), "endpoint": ("secret",), "secret": ("identifier", "endpoint")}
    return [x for x in weak if any(near(role, x[0], x[1]) for role in others[x[2]])]


def _scan(scope: int):
    def make():
        def scan(texts: pa.Array) -> list:
            kinds, starts, ends = [], [], []
            for value in texts:
                text = value.as_py() or ""
                strong = strong_spans(text)
                spans = sorted([*strong, *((a, b, f"weak_{role}") for a, b, role in linked_spans(text, strong, scope))], key=lambda x: x[0])
                kinds.append([k for _, _, k in spans])
                starts.append([a for a, _, _ in spans])
                ends.append([b for _, b, _ in spans])
            return [kinds, starts, ends]

        return scan

    return make


def find_secrets(docs: DataFrame, text: str, scope: int = SCOPE, keep_text: bool = True) -> DataFrame:
    """``docs`` plus ``secrets``: an array of (kind, start, end), by start.

    Positions count characters; ``end`` is exclusive. Kinds are assign, access
    and hex for secrets by form, and weak_identifier, weak_secret and
    weak_endpoint for linked parts. Null and empty texts have none. An input
    column called ``secrets`` is replaced. ``keep_text=False`` leaves the text out
    of the result.
    """
    found = with_computed(docs, F.col(quoted(text)), "`secret kinds` array<string>, `secret starts` array<bigint>, `secret ends` array<bigint>", _scan(scope), drop=() if keep_text else [text])
    spans = F.arrays_zip(F.col("secret kinds").alias("kind"), F.col("secret starts").alias("start"), F.col("secret ends").alias("end"))
    spans = spans.cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumn("secrets", spans).drop("secret kinds", "secret starts", "secret ends")


def redact_secrets(docs: DataFrame, text: str, placeholder: str = PLACEHOLDER, scope: int = SCOPE) -> DataFrame:
    """``docs`` with each stretch of secrets in ``text`` replaced by ``placeholder``; null texts stay null."""

    def make():
        def clean(texts: pa.Array) -> list:
            out = []
            for value in texts:
                old = value.as_py()
                if not old:
                    out.append(old)
                    continue
                strong = strong_spans(old)
                pieces, at = [], 0
                for start, end, _ in sorted([*strong, *linked_spans(old, strong, scope)]):
                    if start >= at:
                        pieces += [old[at:start], placeholder]
                    at = max(at, end)
                out.append("".join([*pieces, old[at:]]))
            return [out]

        return clean

    order = docs.columns
    return with_computed(docs, F.col(quoted(text)), f"{quoted(text)} string", make).select(*[F.col(quoted(c)) for c in order])


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
