"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of the page is one line; menus,
headers, footers, sidebars, notices, adverts, forms and comments leave empty
lines.  The text lengths of a few successive lines are summed in a sliding
window: the main text starts where that sum surges and ends where it dives to
nothing.

A page without text, or a null html, gives an empty text.  Pages are handled one
by one and whole, however long; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.frames import map_batches, read_table

WINDOW = 3
#: A stretch of text beside the largest one belongs to the main text if it has this share of its length.
SHARE = 0.25

#: Elements whose content is never shown as text.  All text of a head is in some of these, so a head needs no end tag.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select|iframe)\b"
                    r"[^>]*>.*?(?:</\1\s*>|\Z)|<![^>]*>|<\?[^>]*>", re.IGNORECASE | re.DOTALL)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""")
BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p "
                   "pre section summary table tbody td tfoot th thead tr ul".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
SURROUNDINGS = frozenset("nav footer aside form menu dialog button".split())
#: Start tags end open elements of these names (first), unless one of the others was opened since.
CELLS = frozenset("td th caption".split())
TABLE_PARTS = CELLS | frozenset("table thead tbody tfoot tr".split())
IMPLIED_ENDS = {name: [(frozenset(["p"]), CELLS | {"table", "button"})] for name in (
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main menu nav ol p pre section summary table ul").split()}
IMPLIED_ENDS["li"].insert(0, (frozenset(["li"]), frozenset(["ul", "ol", "menu"])))
for _name in ("dt", "dd"):
    IMPLIED_ENDS[_name].insert(0, (frozenset(["dt", "dd"]), frozenset(["dl"])))
for _name, _ended in {"td": "td th", "th": "td th", "tr": "tr", "tbody": "thead tbody tfoot caption",
                      "thead": "thead tbody tfoot caption", "tfoot": "thead tbody tfoot caption"}.items():
    IMPLIED_ENDS[_name] = [(frozenset(_ended.split()), frozenset(["table"]))]
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Words in a class, id or role that mark what surrounds a text.
SURROUNDING = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|"
               r"footer|gdpr|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
               r"social|sponsor\w*|subscribe|toolbar|widget)")
WHOLE_NAME = re.compile(rf"(?:^|\s){SURROUNDING}(?:$|\s)", re.IGNORECASE)
#: Containers are often named by several words; `with-sidebar` and the like name the layout beside a text, though.
PART_OF_NAME = re.compile(r"(?:^|[\s_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?<!\bhas[_-])(?<!\bno[_-])"
                          rf"{SURROUNDING}(?:$|[\s_-])", re.IGNORECASE)


def surrounds(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds a menu, notice, advert or the like; an article may have a header of its own."""
    if name in SURROUNDINGS or name == "header" and not in_article:
        return True
    if not attributes or name in ("body", "html", "article", "main"):
        return False
    marks = PART_OF_NAME if name in BLOCKS - PARAGRAPHS else WHOLE_NAME
    return any(marks.search("".join(m)) for m in NAMES.findall(attributes))


class OpenElements:
    """Blocks that are open at a place of the page, and the one among them that is left out, if any."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.numbers: list[int] = []
        self.count: Counter[str] = Counter()
        self.opened = 0
        self.left_out: int | None = None

    def open(self, name: str) -> None:
        self.opened += 1
        self.names.append(name)
        self.numbers.append(self.opened)
        self.count[name] += 1

    def end(self, ended: frozenset[str], within: frozenset[str]) -> None:
        """End the last open element of one of the names, and all in it, unless one of `within` lies between."""
        if not any(self.count[name] for name in ended):
            return
        at = len(self.names) - 1
        while at >= 0 and self.names[at] not in ended:
            if self.names[at] in within:
                return
            at -= 1
        self.count.subtract(self.names[at:])
        del self.names[at:], self.numbers[at:]
        if self.left_out is not None and at <= self.left_out:
            self.left_out = None

    def holder(self) -> int:
        """Number of the innermost element that isn't a mere paragraph or heading; 0 for the page."""
        return next((n for name, n in zip(reversed(self.names), reversed(self.numbers), strict=True)
                     if name not in PARAGRAPHS), 0)


def lines_of(html: str) -> list[tuple[str, int]]:
    """Every block's text and its holder; surroundings leave empty lines."""
    html = HIDDEN.sub(" ", html)
    lines, words = [], []
    inside, article, at = OpenElements(), 0, 0

    def end_line() -> None:
        if text := " ".join(unescape("".join(words)).split()):  # wrappers alone don't part the text
            lines.append((text, inside.holder()))
        words.clear()

    for tag in TAG.finditer(html):
        closing, name = tag[1], tag[2].lower()
        was_left_out = inside.left_out is not None
        if not was_left_out:
            words.append(html[at:tag.start()])
            if name in BLOCKS:
                end_line()
        at = tag.end()
        if closing:
            inside.end(frozenset([name]), frozenset(["table"]) if name in TABLE_PARTS else CELLS)
        else:
            for ended, within in IMPLIED_ENDS.get(name, ()):
                inside.end(ended, within)
        if was_left_out:
            if inside.left_out is not None:
                if not closing and name not in VOID and (name in BLOCKS or name == inside.names[inside.left_out]):
                    inside.open(name)
                continue
            lines += [("", 0)] * WINDOW
            if closing and name not in ("article", "main"):
                continue
        if name == "br":
            words.append(" ")
        if not closing and name not in VOID and surrounds(name, tag[3], article > 0):
            end_line()
            inside.open(name)
            inside.left_out = len(inside.names) - 1
            continue
        if name in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
        if not closing and name in BLOCKS and name not in VOID and name not in ("html", "body"):
            inside.open(name)
    if inside.left_out is None:
        words.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The blocks between the first surge and the last dive of the main text, one on a line."""
    lines = lines_of(html or "")
    sizes = np.array([len(text) for text, _ in lines], np.int64)
    if not sizes.any():
        return ""
    sums = np.convolve(sizes, np.ones(WINDOW, np.int64))  # of each line and those just before it
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]]).astype(np.int8))).reshape(-1, 2)
    # Surges and dives enclose stretches of text.  The main text reaches from the first to the last stretch that
    # comes near the largest, and on to short blocks that stand in the same element as most of the largest.
    weights = np.array([sizes[a:b].sum() for a, b in edges])
    chosen = edges[weights >= SHARE * weights.max()]
    largest: Counter[int] = Counter()
    for text, holder in lines[slice(*edges[weights.argmax()])]:
        largest[holder] += len(text)
    home = largest.most_common(1)[0][0]
    beside = [i for i, (text, holder) in enumerate(lines) if text and holder == home]
    start, end = min(chosen[0][0], beside[0]), max(chosen[-1][1], beside[-1] + 1)
    return "\n".join(text for text, _ in lines[start:end] if text)


def extract(pages: DataFrame) -> DataFrame:
    """Page id, url, main text and its length in code points; other columns are left out."""
    def rows(batch: pa.RecordBatch) -> list:
        texts = [main_text(h) for h in batch.column(2).to_pylist()]
        return [batch.column(0), batch.column(1), texts, [len(t) for t in texts]]

    return map_batches(pages.select("page_id", "url", "html"), rows,
                       "page_id bigint, url string, text string, n_chars bigint", rows=500)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, folder, "pages"))
