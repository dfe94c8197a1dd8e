"""Main text of HTML pages by line-block distribution.

Markup is stripped into lines, one for each block of text. Elements that hold
others (div, section and the like) leave blank lines where they begin and end,
so text of one element stays together and unlike parts of a page lie apart. The
lengths of the lines, links not counted, are summed over a sliding window.
Where the sum surges the main text begins, where it dives to nothing it ends,
and all lines in between are kept, short and linked ones too, with those that
follow without a blank line. A page without a surge is one short text.

Two kinds of markup support this. What never belongs to an article (menus,
footers, forms, scripts, adverts, reader comments and so on, by element or by
the words in its class or id) is left out, unless it turns out to wrap the
article or, on a page that marks none, most of the text. And a marked article
is one stretch, however short its parts.

The page is read once from start to end, so the time grows in proportion to its
length even if elements are never closed.

Rows: a null or empty page has an empty text. Repeated rows are treated alike;
other columns pass through, and a column named like the output is replaced.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercator.llm.arrow_maps import map_batches, with_column

# Lines in a window, and the characters that make a surge.
WINDOW_LINES = 3
SURGE_CHARS = 80

_TAG = re.compile(r"(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<rest>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>")
_LOOSE_TAG = re.compile(r"(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<rest>[^>]*+)>")
_RAW = set("script style noscript template textarea iframe svg title".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold other blocks, and those that are one block of text.
_HOLDERS = set("address article aside body center details dialog div fieldset footer form head header html main menu nav section".split())
_BLOCKS = _HOLDERS | set(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol optgroup option p pre summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a new one of the same name closes.
_SINGLE = set("li dt dd tr td th option".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_NEVER = set("head nav footer aside form menu dialog button select object".split())

_LABEL = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NEVER_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer menu nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_COMMENT_WORDS = set("comment comments commentlist disqus replies".split())
#: First words of labels that only say what a page has, like `has-sidebar`.
_STATE_WORDS = set("has no with without is hide show".split())


@dataclass
class Line:
    """Some text, how much of it is linked, the blank lines before it, and what encloses it."""

    blank: int
    left_out: int
    in_article: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


@dataclass
class Enclosure:
    """An element that looks like none of the article's; `inside` is the enclosure around it."""

    inside: int
    comments: bool
    by_label: bool
    holds_article: bool = False
    closed: bool = False
    chars: int = 0


def _label_words(tag: str, rest: str) -> set[str]:
    """Words of an element's labels that say what it is for."""
    words = set()
    for name, value in _LABEL.findall(rest):
        for label in value.strip("\"'").split():
            parts = re.split(r"[-_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", label).lower())
            if parts[0] in _STATE_WORDS or tag in _HEADINGS:
                continue
            # A section's id names its topic, if it isn't the place for comments.
            words |= set(parts) & _COMMENT_WORDS if tag == "section" and name.lower() == "id" else set(parts)
    return words


class _Reader:
    """Lines and enclosures of a page, from one pass over its markup."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self.enclosures = [Enclosure(-1, False, False)]
        self.open: list[tuple[str, int]] = []  # elements, with the enclosure they make or 0
        self.count: Counter[str] = Counter()
        self.within, self.articles, self.links, self.blank, self.joined = 0, 0, 0, 0, False
        at, closing, pattern, last = 0, {}, _TAG, page.rfind(">")
        while 0 <= (start := page.find("<", at)) < last:
            self._text(page[at:start])
            at = start + 1
            if page.startswith("!--", at):
                at = self._after(page, "-->", at)
            elif page[at : at + 1] in ("!", "?"):
                at = self._after(page, ">", at)
            else:
                m = pattern.match(page, at)
                if not m and page[at : at + 2].lstrip("/")[:1].isalpha():
                    # A quote is never closed. From here on tags end at the next bracket, and no quote is searched for in vain.
                    pattern = _LOOSE_TAG
                    m = pattern.match(page, at)
                if not m:
                    self._text("<")
                    continue
                at, tag = m.end(), m["tag"].lower()
                if m["close"]:
                    self._close(tag)
                elif tag in _RAW:
                    end = closing.setdefault(tag, re.compile(rf"</{tag}\s*>", re.I)).search(page, at)
                    at = end.end() if end else len(page)
                else:
                    self._open(tag, m["rest"])
        self._text(page[at:])

    @staticmethod
    def _after(page: str, mark: str, at: int) -> int:
        end = page.find(mark, at)
        return end + len(mark) if end >= 0 else len(page)

    def _text(self, text: str) -> None:
        if not text:
            return
        if not self.joined:
            if text.isspace():
                return
            self.lines.append(Line(self.blank, self.within, self.articles > 0))
            self.blank, self.joined = 0, True
        self.lines[-1].parts.append(text)
        if self.links:
            self.lines[-1].linked += len(text)
        else:
            self.enclosures[self.within].chars += len(text)

    def _break(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.joined = False
            if tag in ("article", "main"):
                self.blank = WINDOW_LINES
            elif tag in _HOLDERS and not self.articles:
                self.blank += 1

    def _open(self, tag: str, rest: str) -> None:
        if tag in _BLOCKS and self.open and (self.open[-1][0] == "p" or tag in _SINGLE and self.open[-1][0] == tag):
            self._pop()
        self._break(tag)
        if tag == "a":
            self.links = 1
        if tag in _VOID:
            return
        words = _label_words(tag, rest) if "=" in rest else set()
        comments = bool(words & _COMMENT_WORDS)
        labelled = comments or bool(words & _NEVER_WORDS)
        whole_page = tag in ("html", "body", "main") or tag == "article" and not self.articles
        made = 0
        if tag in _NEVER or tag == "header" and not self.articles or labelled and not whole_page:
            made = len(self.enclosures)
            self.enclosures.append(Enclosure(self.within, comments, tag not in _NEVER or tag == "form"))
            self.within = made
        if made or tag in _BLOCKS:
            self.open.append((tag, made))
            self.count[tag] += 1
        if tag in ("article", "main"):
            self.articles += 1
            self.enclosures[self.within].holds_article = True

    def _pop(self) -> None:
        tag, made = self.open.pop()
        self.count[tag] -= 1
        if made:
            self.enclosures[made].closed = True
            self.within = self.enclosures[made].inside
        if tag in ("article", "main"):
            self.articles -= 1

    def _close(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if self.count[tag]:
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()
        self._break(tag)

    def kept(self) -> list[Line]:
        """Lines outside the enclosures that hold neither the article nor, without one, most of the text."""
        every = self.enclosures
        for e in reversed(every[1:]):
            every[e.inside].chars += e.chars
            every[e.inside].holds_article |= e.holds_article and not e.comments
        left_out = [False]
        for e in every[1:]:
            wraps = e.holds_article or not every[0].holds_article and e.by_label and 2 * e.chars > every[0].chars
            left_out.append(left_out[e.inside] or e.closed and (e.comments or not wraps))
        return [line for line in self.lines if not left_out[line.left_out]]


def _surges(lines: list[Line], sizes: list[int]) -> list[tuple[int, int]]:
    """First line and end of every stretch from a surge of the windows to the next dive."""
    blocks: list[int] = []  # lengths with the blank lines between, and the line that each is
    number: list[int] = []
    for i, (line, size) in enumerate(zip(lines, sizes)):
        blank = min(line.blank, WINDOW_LINES) if i else 0
        blocks += [0] * blank + [size]
        number += [-1] * blank + [i]
    found: list[tuple[int, int]] = []
    begin = last = None
    for i in range(len(blocks)):
        if begin is None and number[i] >= 0 and sum(blocks[i : i + WINDOW_LINES]) >= SURGE_CHARS:
            begin = number[i]
        if begin is not None:
            # Short lines at the end belong to it while a window that ends with them is full.
            if number[i] >= 0 and sum(blocks[max(0, i - WINDOW_LINES + 1) : i + 1]) >= SURGE_CHARS:
                last = number[i]
            if not sum(blocks[i : i + WINDOW_LINES]) or i == len(blocks) - 1:
                found.append((begin, (begin if last is None else last) + 1))
                begin = last = None
    return found


def _together(lines: list[Line], begin: int, end: int) -> tuple[int, int]:
    """The stretch with the lines next to it that no blank line parts from it."""
    while begin and not lines[begin].blank:
        begin -= 1
    while end < len(lines) and not lines[end].blank:
        end += 1
    return begin, end


def main_text(page: str) -> str:
    lines = _Reader(page).kept()
    texts = [line.text for line in lines]
    sizes = [max(0, len(text) - line.linked) for line, text in zip(lines, texts)]
    stretches = [_together(lines, *s) for s in _surges(lines, sizes)]
    marked = [i for i, line in enumerate(lines) if line.in_article]
    longest = max((sum(sizes[b:e]) for b, e in stretches if not lines[b].in_article), default=0)
    if marked and 2 * sum(len(texts[i]) for i in marked) >= longest:
        chosen = set(marked)
    else:
        chosen = {i for b, e in stretches for i in range(b, e)} or set(range(len(lines)))
    return " ".join(texts[i] for i in sorted(chosen) if texts[i])


def extract_main_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page as a column `text`."""

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        return with_column(batch, text, pa.array([main_text(p.as_py() or "") for p in batch.column(markup)], pa.string()))

    return map_batches(pages, extract, {text: T.StringType()})
