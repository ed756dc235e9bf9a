"""Main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and commas, less the share of its
text that is links, and passes them up: all to its parent, half to the next
ancestor, a third to the one after. The container with the most points is the
article, or lies in it. Beside an <article>, siblings that score at least a fifth
as high belong to it too. Elsewhere the article reaches up to the element that all
containers with paragraphs worth a fifth of the best one's share, and takes in what
stands beside them there, unless it is mostly links. Navigation, adverts and the like never earn points and are left out
wherever they stand. Forms and elements that only their names mark as such are
kept if they hold most of the page's paragraphs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.shipping import ship_package

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_PARAGRAPH = frozenset("p pre blockquote td li dd h1 h2 h3 h4 h5 h6 div section article".split())
_FORMS = frozenset({"form", "fieldset"})
_LEFT_OUT = frozenset("head nav footer aside button select dialog menu svg canvas object audio video".split())
#: A start tag ends these open elements, up to the nearest list, table or container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("ul ol dl table article section div body html aside nav footer header main form".split())
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Words of a class, id or role that mark what is not article text.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
#: Words that say where such an element stands or what shape it has, as in "site-footer" or "sidebar-left".
_PLACE_WORDS = frozenset(
    "area articles bar block bottom box center column container footer global group header inner item items left links list main "
    "outer page panel post posts primary right secondary section site top wrap wrapper".split()
)
#: Whether an element is kept, left out unless it holds most paragraphs (or nearly all, for comments), or always left out.
_KEPT, _MARKED, _COMMENTS, _ALWAYS_OUT = range(4)
_SHARE = {_MARKED: 0.5, _COMMENTS: 0.9}
_PARAGRAPH_CHARS = 25  # shorter texts, such as the labels of a form, are no paragraphs


def _names(value: str, marks: frozenset[str]) -> bool:
    """Whether a class, id or role is one of ``marks``, alone or with words of place; "has-sidebar" is not."""
    for name in value.split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if not marks.isdisjoint(words) and words <= _ASIDE_WORDS | _PLACE_WORDS:
            return True
    return False


def _standing(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element and all below it are left out."""
    if tag in _LEFT_OUT or tag == "header" and not in_article:
        return _ALWAYS_OUT
    out = _MARKED if tag in _FORMS else _KEPT
    if not attributes or tag in ("html", "body", "main"):
        return out
    marks = _COMMENT_WORDS if tag == "article" else _ASIDE_WORDS
    for name, a, b, c in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), (a or b or c).lower()
        if name in ("class", "id", "role") and _names(value, marks):
            out = max(out, _COMMENTS if _names(value, _COMMENT_WORDS) else _MARKED)
        if name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return _ALWAYS_OUT
    return _ALWAYS_OUT if re.search(r"(?:^|\s)hidden(?:\s|/|$)", _ATTRIBUTE.sub("", attributes).lower()) else out


def _kinds(tag: str) -> list[str]:
    """The tag and the kinds of elements it counts among, as keys of the open elements."""
    scopes = ["*scope"] if tag in ("div", "section") else ["*scope", "*list scope"]
    return [tag, *(["*block"] if tag in _BLOCK else []), *(scopes if tag in _SCOPE else [])]


class _Page:
    """The page's elements in order, each with its parent, and its text pieces in order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.standing, self.articles = [""], [0], [_KEPT], [0]
        self.pieces: list[tuple[int, str | None]] = []  # (element, text); None ends a block
        self.links: list[bool] = [False]
        self.owners = [0]  # the nearest paragraph or container, for each element
        self.open: dict[str, list[int]] = defaultdict(list)  # open elements by tag and kind, outermost first
        at, here = 0, 0
        for found in _PIECE.finditer(html):
            if found.start() > at:
                self.pieces.append((here, html[at:found.start()]))
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            if found["end"]:
                here = self._closed(here, tag)
            elif tag in _VOID:
                self.pieces.append((here, None if tag == "hr" else " "))
                continue
            else:
                here = self._opened(here, tag, found["attributes"])
            if tag in _BLOCK:
                self.pieces.append((here, None))
        if at < len(html):
            self.pieces.append((here, html[at:]))
        self.aside = self._left_out()

    def _opened(self, here: int, tag: str, attributes: str) -> int:
        if tag in _BLOCK:
            here = self._left(here, {"p"}, "*scope")
        if tag in _ENDS:
            here = self._left(here, _ENDS[tag], "*list scope")
        new = len(self.tags)
        self.tags.append(tag)
        self.parents.append(here)
        self.standing.append(_standing(tag, attributes, self.articles[here] > 0))
        self.links.append(self.links[here] or tag == "a")
        self.owners.append(new if tag in _PARAGRAPH else self.owners[here])
        for kind in _kinds(tag):
            self.open[kind].append(new)
        self.articles.append(self.articles[here] or (new if tag == "article" else 0))
        return new

    def _left(self, here: int, tags: set[str], scope: str) -> int:
        """Leaves the outermost open element of ``tags`` within the innermost one of the scope."""
        floor = self.open[scope][-1] if self.open[scope] else 0
        inner = [nodes[at] for nodes in (self.open[t] for t in tags) if (at := bisect_right(nodes, floor)) < len(nodes)]
        return self._climbed(here, self.parents[min(inner)]) if inner else here

    def _closed(self, here: int, tag: str) -> int:
        """Where an end tag leads; one that nothing opened, or that would end a block around it, is passed over."""
        if not self.open[tag]:
            return here
        node = self.open[tag][-1]
        if tag not in _BLOCK and self.open["*block"] and self.open["*block"][-1] > node:
            return here
        return self._climbed(here, self.parents[node])

    def _climbed(self, here: int, above: int) -> int:
        """``above``, with the elements up to it closed."""
        while here != above:
            for kind in _kinds(self.tags[here]):
                self.open[kind].pop()
            here = self.parents[here]
        return above

    def _below(self, standing: tuple[int, ...]) -> list[bool]:
        """Whether each element has one of ``standing`` or lies in one that has."""
        out = [False] * len(self.tags)
        for node in range(1, len(out)):
            out[node] = out[self.parents[node]] or self.standing[node] in standing
        return out

    def _summed(self, values: list[int]) -> list[int]:
        """For each element, the sum over it and all below it."""
        out = list(values)
        for node in range(len(out) - 1, 0, -1):
            out[self.parents[node]] += out[node]
        return out

    def _left_out(self) -> list[bool]:
        """Whether each element is left out, once marked ones that hold most of the page's paragraphs are kept."""
        if _MARKED in self.standing or _COMMENTS in self.standing:
            hidden = self._below((_ALWAYS_OUT,))
            size = [0] * len(self.tags)
            for node, text in self.pieces:
                if text and not hidden[node] and not self.links[node]:
                    size[self.owners[node]] += len(text.strip())
            held = self._summed([n if n >= _PARAGRAPH_CHARS else 0 for n in size])
            marked = self._below((_MARKED, _COMMENTS, _ALWAYS_OUT))
            # An article that stands outside all marked elements is the page's text, however long the others are.
            if not any(tag == "article" and held[i] and not marked[i] for i, tag in enumerate(self.tags)):
                for node, standing in enumerate(self.standing):
                    if standing in _SHARE and held[node] > _SHARE[standing] * held[0]:
                        self.standing[node] = _KEPT
        return self._below((_MARKED, _COMMENTS, _ALWAYS_OUT))

    def _mostly_text(self) -> list[bool]:
        """Whether each element has text that is not mostly links; short paragraphs and headings may have few."""
        size, linked = [0] * len(self.tags), [0] * len(self.tags)
        for node, text in self.pieces:
            if text and not self.aside[node]:
                n = len(text.strip())
                size[node] += n
                linked[node] += n * self.links[node]
        size, linked = self._summed(size), self._summed(linked)
        short = [n < 80 and tag in _PARAGRAPH - {"div", "section", "article"} for n, tag in zip(size, self.tags)]
        return [n > 0 and a <= n * (0.25 if s else 0.5) for n, a, s in zip(size, linked, short)]

    def points(self) -> tuple[list[float], list[float]]:
        """The score of every element, and the part of it that comes from its own paragraphs."""
        size, commas, linked = ([0] * len(self.tags) for _ in range(3))
        for node, text in self.pieces:
            if text and not self.aside[node] and (n := len(text.strip())):
                owner = self.owners[node]
                size[owner] += n
                commas[owner] += text.count(",")
                linked[owner] += n * self.links[node]
        out, direct = [0.0] * len(self.tags), [0.0] * len(self.tags)
        for node, n in enumerate(size):
            if n:
                own = (1 + commas[node] + min(n / 100, 3)) * (1 - linked[node] / n)
                above = node if self.tags[node] in ("div", "section", "article") else self.parents[node]
                direct[above] += own
                for level in (1, 2, 3):
                    out[above] += own / level
                    if not above:
                        break
                    above = self.parents[above]
        return out, direct

    def _spread(self, direct: list[float], best: int) -> list[bool]:
        """Whether each element belongs to an article that stands in several containers."""
        least = max(direct) / 5
        rich = [d >= least > 0 for d in direct]
        rich[best] = True
        holds = self._summed([int(r) for r in rich])
        whole = max(node for node, n in enumerate(holds) if n == holds[0])  # the innermost element with all of them
        if whole == best:
            whole = self.parents[best]
        text = self._mostly_text()
        within = [False] * len(self.tags)
        for node in range(len(self.tags)):
            above = self.parents[node]
            # Inside a rich container everything counts; beside one, what is not mostly links.
            within[node] = node == whole or node > 0 and within[above] and (rich[above] and above != whole or holds[node] > 0 or text[node])
        return within

    def main_text(self) -> str:
        points, direct = self.points()
        best = max(range(len(points)), key=lambda i: points[i])
        if not points[best] and not any(t and t.strip() and not self.aside[n] for n, t in self.pieces):
            return ""
        best = self.articles[best] or best
        if self.articles[best]:
            floor = max(points[best] / 5, 1e-9)
            within = [False] * len(self.tags)
            for node in range(len(self.tags)):
                sibling = node and self.parents[node] == self.parents[best] and points[node] >= floor
                within[node] = node == best or bool(sibling) or node > 0 and within[self.parents[node]]
        else:
            within = self._spread(direct, best)
        blocks, block = [], []
        for node, text in [*self.pieces, (0, None)]:
            if text is None:
                if joined := " ".join(unescape("".join(block)).split()):
                    blocks.append(joined)
                block = []
            elif within[node] and not self.aside[node]:
                block.append(text)
        return "\n\n".join(blocks)


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order with an empty line between, or an empty text."""
    return _Page(html).main_text() if html else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, with the main text of each as ``text`` and its length as ``n_chars``.

    The whole page is read. Null and empty pages, and pages without an article,
    get an empty text. Columns named ``text`` or ``n_chars`` are replaced.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in html), pa.string())

    return pages.withColumn("text", extract("html")).drop("html").withColumn("n_chars", F.length("text").cast("long"))
