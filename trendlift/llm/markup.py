"""Tags and text of an HTML page, in time proportional to its length however broken it is."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

# A tag without angle brackets inside; the search for its end stops at the next one.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"<>]*"|'[^'<>]*')*+)>""")
_ODD_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*+)")
_MARKS = re.compile(r"""(=\s*)?["']|>""")


def _tag_ends(html: str) -> tuple[list[int], list[int]]:
    """Places of all closing brackets and quotes, and where a tag ends in which each is the next one.

    Brackets in a quoted value do not end a tag. A quote that follows no equals
    sign, or has no partner, is an ordinary character.
    """
    marks = [(mark.end() - 1, mark[1] is not None) for mark in _MARKS.finditer(html)]
    ends = [-1] * (len(marks) + 1)
    bracket, partner = -1, {}
    for i in range(len(marks) - 1, -1, -1):
        place, opens = marks[i]
        if html[place] == ">":
            ends[i] = bracket = place
            continue
        closed = partner.get(html[place])
        ends[i] = ends[i + 1] if not opens else bracket if closed is None else ends[closed + 1]
        partner[html[place]] = i
    return [place for place, _ in marks], ends


def tokens(html: str, skipped: frozenset[str]) -> Iterator[tuple[str | None, bool, str]]:
    """A page's tags as (name, whether it closes, attributes) and the text between them as (None, False, text).

    Comments, declarations and the content of ``skipped`` elements are left out.
    What has no end goes on to the end of the page, as in browsers, but a lone
    bracket that no tag follows is text.
    """
    at, last, odd = 0, html.rfind(">"), None
    while at < len(html):
        start = html.find("<", at)
        if start != at:
            yield None, False, html[at : start if start >= 0 else None]
            if start < 0:
                return
        tag = _TAG.match(html, start)
        if tag:
            at, attributes = tag.end(), tag[3]
        elif html.startswith("<!--", start):
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
            continue
        elif start > last:
            yield None, False, html[start:]
            return
        elif html[start + 1] in "!?/" and not _ODD_TAG.match(html, start):
            at = html.find(">", start) + 1
            continue
        elif tag := _ODD_TAG.match(html, start):
            odd = odd or _tag_ends(html)
            end = odd[1][bisect_left(odd[0], tag.end())]
            if end < 0:
                at = start + 1
                yield None, False, "<"
                continue
            at, attributes = end + 1, html[tag.end() : end]
        else:
            at = start + 1
            yield None, False, "<"
            continue
        name = tag[2].lower()
        yield name, bool(tag[1]), attributes
        if name in skipped and not tag[1] and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)


def text_between_tags(html: str) -> str:
    """The text of a page, with a space for every tag; scripts and styles are left out."""
    return " ".join(text for name, _, text in tokens(html, frozenset(["script", "style"])) if name is None)
