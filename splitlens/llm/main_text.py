"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that never hold an article's text. What belongs into a page's head is among them.
NEVER = frozenset(
    "title script style noscript template nav header footer aside button select textarea iframe svg "
    "object canvas audio video dialog menu".split()
)
#: Parts of a form that go with its controls.
FORM_PARTS = frozenset("label legend datalist output meter progress".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block; all others begin a new one.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose start ends an open paragraph.
ENDS_P = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp".split()
)
#: Tags inside these don't end what lies around them.
SCOPE = frozenset("table td th caption object template marquee".split())
TABLE = frozenset(["table"])
TABLE_PARTS = frozenset("table caption tbody thead tfoot tr td th".split())
ITEMS = SCOPE | ENDS_P - {"address", "div", "p"}
CELLS, ROWS = frozenset(["td", "th"]), frozenset(["tr"])
SECTIONS = frozenset("tbody thead tfoot caption".split())
#: By start tag: the elements that it ends, in this order, and those that they are not looked for beyond.
ENDS = {
    **dict.fromkeys(ENDS_P, [({"svg"}, {"foreignobject", "desc"}), ({"p"}, SCOPE | {"button"})]),
    **dict.fromkeys(CELLS, [(CELLS, TABLE)]),
    **dict.fromkeys(ROWS, [(CELLS, TABLE), (ROWS, TABLE)]),
    **dict.fromkeys(SECTIONS, [(CELLS, TABLE), (ROWS, TABLE), (SECTIONS, TABLE)]),
    **{x: [({x}, SCOPE)] for x in ("a", "button", "nobr", "select")},
    **dict.fromkeys(("input", "textarea"), [({"select"}, SCOPE)]),
    "option": [({"option"}, {"select", "datalist"})],
}
ENDS["li"] = [*ENDS["li"], ({"li"}, ITEMS)]
ENDS["dt"] = ENDS["dd"] = [*ENDS["dd"], ({"dt", "dd"}, ITEMS)]
#: Names that pages give to parts beside the article, as words of a class, id or role.
BESIDE = frozenset(
    "ad ads advert advertisement advertisements adverts sponsor sponsored promo banner cookie cookies consent "
    "notice notices alert popup modal newsletter subscribe sidebar menu nav navigation navbar breadcrumb "
    "breadcrumbs footer header masthead comment comments disqus share sharing social related login search "
    "contentinfo complementary".split()
)
SPACE = re.compile(r"\s+")


class Node:
    """A block element. Inline elements count as tags and link characters of the block around them."""

    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.parts: list[str | Node] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.sum = 0.0


class Page(HTMLParser):
    """Builds the tree of blocks, without the elements beside the article.

    Elements end where browsers end them, be their end tags there or not.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Node("body", None)
        self.blocks = [self.at]
        #: Open elements, each with the block that its text goes to, and how many there are of a tag.
        self.open: list[tuple[str, Node]] = []
        self.count: Counter[str] = Counter()
        #: Place among them of the one that is left out with all that it holds.
        self.skipped: int | None = None
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            self.end_head()
            return
        for tags, within in ENDS.get(tag, ()):
            self.end(tags, within)
        if tag in HEADINGS and self.open and self.open[-1][0] in HEADINGS:
            self.cut(len(self.open) - 1)
        if self.skipped is None:
            in_form = self.count["form"] and tag in FORM_PARTS
            if tag in NEVER or in_form or (tag not in ("article", "main") and beside(attrs)):
                if tag not in VOID:
                    self.skipped = len(self.open)
            elif tag in INLINE:
                self.at.tags += 1
                if tag == "a":
                    self.in_link = True
                    self.at.link_tags += 1
                elif tag == "br":
                    self.at.parts.append(" ")
            else:
                node = Node(tag, self.at)
                self.at.parts.append(node)
                self.blocks.append(node)
                if tag not in VOID:
                    self.at, self.in_link = node, False
        if tag not in VOID:
            self.open.append((tag, self.at))
            self.count[tag] += 1

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            if self.skipped is not None:
                self.cut(self.skipped)
        elif tag == "head":
            self.end_head()
        elif tag in INLINE:
            if tag == "a" and self.skipped is None:
                self.in_link = False
            self.end({tag}, SCOPE)
        elif tag in HEADINGS:
            self.end(HEADINGS, SCOPE)
        elif tag in TABLE_PARTS:
            self.end({tag}, TABLE)
        else:
            self.end({tag}, SCOPE | {"ul", "ol"} if tag == "li" else SCOPE)

    def handle_data(self, data):
        if self.skipped is None:
            self.at.parts.append(data)
            n = len(data) - data.count(" ")
            self.at.chars += n
            if self.in_link:
                self.at.link_chars += n

    def parse_marked_section(self, i, report=1):
        """`<![` begins a comment that ends at the next `>`, whatever follows."""
        return self.parse_bogus_comment(i, report)

    def end_head(self) -> None:
        """End what the page's head left open."""
        if self.skipped is not None and self.open[self.skipped][0] in ("title", "noscript", "template"):
            self.cut(self.skipped)

    def end(self, tags: Set[str], within: Set[str]) -> None:
        """End the innermost open element of these tags and all in it, not looking beyond those of `within`.

        Blocks that began in an inline element outlast it, unless it is left out.
        """
        if not any(self.count[x] for x in tags):
            return
        outlasts = False
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in tags:
                if tag in INLINE and outlasts and i != self.skipped:
                    del self.open[i]
                    self.count[tag] -= 1
                    if self.skipped is not None and i < self.skipped:
                        self.skipped -= 1
                else:
                    self.cut(i)
                return
            if tag in within:
                return
            outlasts = outlasts or tag not in INLINE

    def cut(self, place: int) -> None:
        """End the open element at this place and all in it."""
        for tag, _ in self.open[place:]:
            self.count[tag] -= 1
        del self.open[place:]
        if self.skipped is not None and self.skipped >= place:
            self.skipped = None
        at = self.open[-1][1] if self.open else self.blocks[0]
        if at is not self.at:
            self.at, self.in_link = at, False


def beside(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a whole class, id or role names a part beside the article, as `sidebar` or `cookie-banner`.

    A name that only holds such a word, as `ad-free` or `layout-left-sidebar`, says nothing; density decides.
    """
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for word in value.lower().split():
                parts = set(filter(None, re.split(r"[^a-z]+", word)))
                if parts and parts <= BESIDE:
                    return True
    return False


def score(blocks: list[Node]) -> None:
    """Densities and their sums. Blocks come parents first.

    The composite density of a block is its characters per tag, times a logarithm of its ratios of
    text to links, whose base grows with the share of link text: link lists fall towards 0.
    """
    for node in reversed(blocks):
        if node.parent:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    body = blocks[0]
    shared = body.link_chars / max(1, body.chars)
    for node in blocks:
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + shared * node.chars + math.e)
            ratio = node.chars / max(1, node.link_chars) * node.tags / max(1, node.link_tags)
            node.density = node.chars / node.tags * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + 1)
        if node.parent:
            node.parent.sum += node.density


def article(blocks: list[Node]) -> Node:
    """The block with the largest sum of its children's densities, with the rest of its article.

    The threshold is the least density on the way from there to the body. The choice widens to the
    enclosing article or main element or, without one, as long as text beside it reaches the threshold.
    """
    best = max(blocks, key=lambda x: (x.sum, x.density))
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    threshold = min(x.density for x in way)
    chosen = best
    for node, parent in zip(way, way[1:], strict=False):
        others = [x for x in parent.parts if isinstance(x, Node) and x is not node and x.chars]
        if any(x.density >= threshold for x in others) or any(x.tag in ("h1", "h2") for x in others):
            chosen = parent
    named = [x for x in way if x.tag in ("article", "main")]
    return named[-1] if named else chosen


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line, white space made single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers' comments
    go; nothing else is dropped or shortened. Of a form, controls and labels go and density judges the
    rest, as pages may be wrapped in one. Broken markup is read as far as browsers agree on it.
    A null, empty or textless page gives an empty text.
    """
    page = Page()
    page.feed(html or "")
    page.close()
    score(page.blocks)
    lines: list[str] = []
    run: list[str] = []

    def end_line() -> None:
        if line := SPACE.sub(" ", "".join(run)).strip():
            lines.append(line)
        run.clear()

    todo: list[str | Node | None] = [article(page.blocks)]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        end_line()
        if part:
            todo += [None, *reversed(part.parts)]
    end_line()
    return "\n".join(lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds `text` and `n_chars` to `page_id` and `url`, from `html`; one row per row."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {ids}, url string, text string, n_chars long")
