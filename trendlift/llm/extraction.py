"""Main-text extraction from web pages by consensus among the pages of a host.

Every page's containers get a score: text in paragraphs counts for them, text in
links does not. From the best one, the choice moves up to the container of
the whole article, with its headline and all its parts. Each page votes for the
generalised path (tags and classes, without numbers) of that container, the votes
are added up per host, and every page is extracted again at the path that won on
its host. One odd page thus follows the template of its siblings; a page that
lacks the path keeps its own choice.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.llm.markup import tokens
from trendlift.llm.tasks import free_columns, quoted, with_computed
from trendlift.sources.storage import stage

_ATTRIBUTE = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements whose content is never article text.
_SKIPPED = frozenset("iframe noscript script select style svg template textarea title".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that hold one piece of the text itself; their names say nothing about boilerplate.
_TEXTS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Elements nested deeper than this count as siblings, as in browsers.
_DEPTH = 512
_CONTAINERS = frozenset("article body div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer head header menu nav".split())
_BOILERPLATE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|notices?|gdpr|popup|modal|newsletter|subscribe|"
    r"sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|replies|disqus|respond|share|sharing|social|related|recommended|"
    r"widget|toolbar|pagination|complementary|contentinfo|search|login|signup|"
    r"(?:user|reader)?comment(?:s|list|section|area|thread|body|form|box)+)(?:$|[\s_-])"
)
# Class names such as has-sidebar describe the layout around an element, not the element.
_LAYOUT_FLAGS = re.compile(r"(?i)(?<!\S)(?:has|no|not|with|without)[_-]\S+")
# Parts that can hold much more text than a short article beside them.
_WORDY_NAMES = re.compile(r"(?i)comment|replies|disqus|respond|cookie|consent|gdpr|notice|popup|modal|related|recommended")
# Tags that an opening tag of the same kind closes first, as browsers do.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Element:
    """An element of a page with totals over everything in it; ``first`` and ``last`` bound its text blocks."""

    __slots__ = ("tag", "step", "names", "parent", "link", "dropped", "doubted", "doubts", "hidden", "first", "last", "text", "linked", "prose", "paragraphs")

    def __init__(self, tag: str, step: str, names: str, parent, first: int):
        self.tag, self.step, self.names, self.parent, self.first = tag, step, names, parent, first
        self.last = self.text = self.linked = self.prose = self.paragraphs = 0
        self.link = tag == "a" or parent is not None and parent.link
        # Dropped elements never hold article text; doubted ones look like boilerplate and are judged by what they hold.
        self.dropped = self.hidden = parent is not None and parent.dropped
        self.doubted = tag == "form" or tag in _BLOCKS and tag not in _TEXTS and tag not in ("body", "article", "main") and bool(names) and _is_boilerplate(names)
        self.doubts = self.doubted + (parent.doubts if parent is not None else 0)


def _step(tag: str, attributes: str) -> tuple[str, str]:
    """A tag's generalised step in a path, and its names (class, id, role) as one string."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    classes = ".".join(sorted(set(re.sub(r"[\d>]+", "", found.get("class", "")).split())))
    return (f"{tag}.{classes}" if classes else tag), " ".join(found.values())


@lru_cache(maxsize=4096)
def _is_boilerplate(names: str) -> bool:
    return bool(_BOILERPLATE_NAMES.search(_LAYOUT_FLAGS.sub("", names)))


def _around(element: _Element) -> list[_Element]:
    """``element`` and the elements around it, from the inside out."""
    found = [element]
    while found[-1].parent is not None:
        found.append(found[-1].parent)
    return found


def _path(element: _Element) -> str:
    return "".join(f">{outer.step}" for outer in reversed(_around(element)[:-1]) if outer.tag in _BLOCKS)


def _plain(pieces: list[str]) -> str:
    return " ".join(entities.unescape("".join(pieces)).split())


def _scan(html: str) -> tuple[list[_Element], list[list[tuple[str, _Element]]]]:
    """All elements of a page in order (but inline ones other than links and buttons), and its text blocks as pieces with their element."""
    root = _Element("body", "", "", None, 0)
    stack, elements = [root], [root]
    blocks: list[list[tuple[str, _Element]]] = []
    pieces: list[tuple[str, _Element]] = []
    open_tags: Counter[str] = Counter()
    inside = 0  # open article and main elements

    def close(depth: int) -> None:
        nonlocal inside
        for element in stack[depth:]:
            element.last = len(blocks)
            open_tags[element.tag] -= 1
            inside -= element.tag in ("article", "main")
        del stack[depth:]

    for tag, closing, value in tokens(html, _SKIPPED):
        top = stack[-1]
        if tag is None:
            if not top.dropped:
                pieces.append((value, top))
            continue
        block = tag in _BLOCKS
        if block and pieces:
            if not all(text.isspace() for text, _ in pieces):
                blocks.append(pieces)
            pieces = []
        elif tag == "br" and pieces:
            pieces.append((" ", top))
        if not block and tag not in ("a", "button", "dialog", "menu") or tag == "hr":
            continue
        # A new block ends an open paragraph, with whatever inline tags are open in it.
        ends = {tag} if closing or tag == "a" else _CLOSES.get(tag, set()) | {"p"} if block else set()
        if any(open_tags[end] for end in ends):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    close(depth)
                    break
                # Neither a new tag nor a stray closing one reaches beyond the block or container that it is in.
                if stack[depth].tag in (_CONTAINERS if closing and not block else _BLOCKS if not closing else ()):
                    break
        if closing:
            continue
        if len(stack) > _DEPTH:
            close(_DEPTH)
        element = _Element(tag, *_step(tag, value), stack[-1], len(blocks))
        if tag in _BOILERPLATE_TAGS and not (tag == "header" and inside):
            element.dropped = element.hidden = True
        open_tags[tag] += 1
        inside += tag in ("article", "main")
        stack.append(element)
        elements.append(element)
    if not all(text.isspace() for text, _ in pieces):
        blocks.append(pieces)
    close(0)
    return elements, blocks


def _hide(elements: list[_Element], blocks: list[list[tuple[str, _Element]]]) -> None:
    """Hide the doubted elements and all below them, but not those that the article is in.

    These are the ones around the page's main article element, and the ones with
    most of the page's paragraph text (nearly all of it, where comments, notices
    and the like are named).
    """
    clear = 0
    for pieces in blocks:
        home, length = pieces[0][1], sum(len(text) for text, element in pieces if not element.link)
        if home.tag in ("p", "pre", "blockquote") or length > 80:
            home.paragraphs += length
            clear += 0 if home.doubts else length
    for element in reversed(elements[1:]):
        element.parent.paragraphs += element.paragraphs
    total = elements[0].paragraphs
    shown = {id(e) for e in elements if e.doubted and e.paragraphs > (0.9 if _WORDY_NAMES.search(e.names) else 0.5) * total}
    articles = [e for e in elements if e.tag in ("article", "main") and not e.dropped and not _is_boilerplate(e.names)]
    if articles:
        # An article element inside fewer doubted ones is rather the main one than a teaser or a comment.
        main = min(articles, key=lambda e: (e.doubts, -e.paragraphs))
        if main.paragraphs >= clear:
            shown |= {id(e) for e in _around(main)}
    for element in elements[1:]:
        element.hidden = element.dropped or element.parent.hidden or element.doubted and id(element) not in shown


def parse(html: str) -> tuple[list[str], list[_Element]]:
    """A page's text blocks ('' where all is hidden) and its visible containers, both in page order.

    Totals are added up from the inside out, so every element is looked at once.
    """
    elements, found = _scan(html)
    if any(element.doubted for element in elements):
        _hide(elements, found)
    blocks = []
    for pieces in found:
        pieces = [(text, element) for text, element in pieces if not element.hidden]
        text = _plain([text for text, _ in pieces])
        blocks.append(text)
        if text:
            home, links = pieces[0][1], [text for text, element in pieces if element.link]
            linked = len(_plain(links)) if links else 0
            prose = max(0, len(text) - linked)
            home.text += len(text)
            home.linked += linked
            home.prose += prose if home.tag in ("p", "pre", "blockquote") or prose > 80 else prose // 2
    for element in reversed(elements[1:]):
        element.parent.text += element.text
        element.parent.linked += element.linked
        # A container's own paragraphs count in full, those of the containers inside it at half and less.
        element.parent.prose += element.prose / 2 if element.tag in _CONTAINERS else element.prose
    return blocks, [element for element in elements if element.tag in _CONTAINERS and not element.hidden]


def _whole(element: _Element) -> _Element:
    """The container of the whole article that ``element`` is a part of.

    An article element around it is taken as it is. Other containers are taken
    when less than half of the text that they add is in links; those beyond the
    outermost article or main element are not considered.
    """
    around = _around(element)
    marked = [i for i, outer in enumerate(around) if outer.tag in ("article", "main")]
    whole = element
    for outer in around[1 : marked[-1] + 1 if marked else None]:
        if outer.tag == "article" or outer.tag in _CONTAINERS and 2 * (outer.linked - whole.linked) < outer.text - whole.text:
            whole = outer
    return whole


def _best(containers: list[_Element]) -> _Element:
    """The container that holds the page's article."""
    bonus = {"article": 2.0, "main": 1.2}
    return _whole(max(containers, key=lambda element: element.prose * bonus.get(element.tag, 1.0)))


def _at_path(containers: list[_Element], path: str) -> list[_Element]:
    """The containers whose generalised path is ``path``; it is empty for the page itself."""
    last = path.rpartition(">")[2]
    return [element for element in containers if element.step == last and _path(element) == path]


def extract(html: str, path: str | None = None) -> str:
    """The main text at ``path``, or at the page's own best container when no container has that path.

    What belongs to the same article around the path comes along, so a page with
    more parts than its siblings keeps them.
    """
    blocks, containers = parse(html)
    there = _at_path(containers, path) if path is not None else []
    # A list of links can have the same path as the article; it counts only where there is nothing else.
    there = [element for element in there if 2 * element.linked < element.text] or there
    wanted, end = [], 0
    for element in sorted({id(e): e for e in map(_whole, there)}.values(), key=lambda e: e.first) or [_best(containers)]:
        wanted += blocks[max(end, element.first) : element.last]
        end = max(end, element.last)
    return "\n\n".join(filter(None, wanted))


def main_text(pages: DataFrame, html: str, host) -> DataFrame:
    """``pages`` plus ``main_text``: the article's blocks, joined by blank lines.

    ``host`` is the column whose pages share a template. Pages with a null host
    form one group. Null, empty and textless pages give an empty text. An input
    column called ``main_text`` is replaced.
    """
    site = F.coalesce(host, F.lit(""))

    def vote():
        def best(values: pa.Array) -> list:
            out = []
            for value in values:
                chosen = _best(parse(value.as_py() or "")[1])
                out.append(_path(chosen) if chosen.linked < chosen.text else None)
            return [out]

        return best

    votes = with_computed(pages.select(site.alias("site"), F.col(quoted(html)).alias("html")), F.col("html"), "path string", vote, drop=["html"])
    votes = votes.where(F.col("path").isNotNull()).groupBy("site", "path").agg(F.count("*").alias("n"))
    # The largest count wins; of equal counts, the path that comes last in the alphabet.
    winners = stage(votes.groupBy("site").agg(F.max(F.struct("n", "path"))["path"].alias("path")), "paths")

    kept = free_columns(pages, ["main_text"])
    rows = pages.select(*[F.col(quoted(c)) for c in kept], site.alias("site of page"))
    rows = rows.join(winners.withColumnsRenamed({"site": "site of page", "path": "path of site"}), "site of page", "left")
    both = F.struct(F.col(quoted(html)).alias("html"), F.col("path of site").alias("path"))

    def again():
        return lambda values: [[extract(row["html"] or "", row["path"]) for row in values.to_pylist()]]

    return with_computed(rows, both, "main_text string", again).drop("site of page", "path of site")
