"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page becomes a flat list of text blocks.  A block is described by its word count and link
density, those of the blocks before and after it, and whether it stands in an article or in a part
whose tag or class names something else (a menu, an advert, comments).  The tree is trained on the
blocks of a few made-up pages that are listed below with their labels.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from formwright.llm.text import extended
from formwright.session import ship_package

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|svg|title|iframe|object|select|textarea|button|math|canvas"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>|</?[a-z][^>]*>?|<[!?][^>]*>?",
    re.IGNORECASE | re.DOTALL)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr p li dt dd tr td th".split())
ASIDE_TAGS = frozenset("nav footer aside menu dialog address".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer "
    "discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that make a class say how a page is laid out, not what an element holds (has-sidebar, comments-open).
STATES = frozenset("has have no with without open closed enabled disabled on off active layout".split())
WHOLE_PAGE = frozenset("html body main article".split())


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    aside: bool
    article: bool
    heading: bool


def names_aside(tag: str, attributes: str) -> str:
    """Whether an element's tag, class, id or role names something other than the text: ``yes``, ``no`` or ``perhaps``.

    A class that only holds such a name, as in right-sidebar, may also describe a wrapper around
    the whole page, and so may a form."""
    verdict = "yes" if tag in ASIDE_TAGS else "perhaps" if tag == "form" else "no"
    for _, double, single, bare in re.findall(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", attributes, re.IGNORECASE):
        for name in (double + single + bare).lower().split():
            words = re.findall("[a-z]+", name)
            if not STATES.isdisjoint(words):
                continue
            if words and words[0] in ("comment", "comments"):
                return "yes"
            if tag in WHOLE_PAGE:
                continue
            if name in ASIDE_NAMES:
                return "yes"
            if not ASIDE_NAMES.isdisjoint(set(words) - {"widget"}):
                verdict = "perhaps" if verdict == "no" else verdict
    return verdict


def split_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded, white space made single.

    An element that is perhaps an aside is none if it holds more than half of the page's words."""
    blocks: list[Block] = []
    doubts: list[list[int]] = []  # for every block, the elements around it that are perhaps asides
    held: list[int] = []  # words in each such element
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool, bool, int]] = []
    links, heading, last = 0, False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(text, words, min(1.0, in_links / words), any(tag[1] for tag in open_tags),
                                any(tag[2] for tag in open_tags), heading))
            doubts.append([tag[3] for tag in open_tags if tag[3] >= 0])
            for element in doubts[-1]:
                held[element] += words
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if links:
            linked.append(text)

    for m in MARKUP.finditer(page):
        if m.start() > last:
            add(page[last:m.start()])
        last = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if m[2] else 1
        if name in INLINE:
            continue
        close()
        if re.fullmatch("h[1-6]", name):
            heading = not m[2]
        elif m[2]:
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if at is not None:
                del open_tags[at:]
        elif name not in VOID and not m[4].endswith("/"):
            aside = names_aside(name, m[4])
            inside = any(tag[2] for tag in open_tags)
            if aside == "perhaps":
                held.append(0)
            open_tags.append((name, aside == "yes" or name == "header" and not inside, name in ("article", "main"),
                              len(held) - 1 if aside == "perhaps" else -1))
    if last < len(page):
        add(page[last:])
    close()
    total = sum(block.words for block in blocks)
    return [block._replace(aside=True) if any(2 * held[element] <= total for element in around) else block
            for block, around in zip(blocks, doubts)]


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Numbers that describe each block and its neighbours; the ends of a page count as empty blocks."""
    edge = Block("", 0, 0.0, False, False, False)
    around = [edge, *blocks, edge]
    return [(b.words, b.link_density, a.words, a.link_density, c.words, c.link_density,
             float(b.aside), float(b.article), float(b.heading)) for a, b, c in zip(around, blocks, around[2:])]


# Made-up pages for training.  A block that starts with + belongs to the main text.
_LONG = "the river rose in spring and the town moved its market up the hill where it has stayed for years "
LABELLED_PAGES = (
    f"<header><a>Home</a></header><nav><ul><li><a>News</a><li><a>Sport</a></ul></nav><article><h1>+The river</h1><p>+{_LONG}"
    f"<p>+It rained.<p>+{_LONG * 3}</article><footer>All rights reserved by the town paper</footer>",
    f"<div class=ad>Buy two boats and get one more free today</div><article><h1>+A short one</h1><p>+Yes.</p><p>+{_LONG}</p>"
    f"<div class=comments><p>{_LONG}</p><p>Nice read</p></div></article><footer>Contact</footer>",
    f"<div><a>Home</a> <a>About us</a> <a>Shop</a></div><div><h2>+Old bridges</h2><p>+{_LONG * 2}</p><p>+{_LONG}</p></div>"
    f"<div class=sidebar><p>{_LONG}</p></div><div><a>Terms of use</a> <a>Privacy</a></div>",
    f"<div><a>Start</a></div><div><p>+{_LONG}</p><p>+See <a>the map</a> of the old town and its seven gates and walls</p>"
    f"<p>+{_LONG * 2}</p></div><div><p><a>More stories from the region this week</a></p><p>Share</p></div>",
    f"<main><p>+{_LONG}</p><aside>{_LONG}</aside><p>+So it ends.</p></main><form>Leave your name and your mail here</form>",
    f"<article><p>+One line.</p><p>+Two.</p></article><div class=cookie>{_LONG * 2}</div><footer><p>{_LONG}</p></footer>",
    f"<div>Log in</div><div>Menu</div><p>+{_LONG * 2}</p><p>+{_LONG * 2}</p><div>Top</div><div>Imprint</div>",
    f"<nav>Menu</nav><article><p>+{_LONG * 4}<p>+So.<p>+{_LONG}<p>+Then it rained again.<p>+No.<p>+{_LONG * 2}<p>+End of it."
    f"<div class=related>{_LONG}</div></article><div class=ad>{_LONG}</div><footer>Top</footer>",
    f"<div class=ad>One sentence of an advert stands here.</div><article><h1>+{_LONG}</h1><p>+{_LONG * 9}<p>+{_LONG * 5}<p>+It was"
    f" late.</article><footer>{_LONG}</footer><div class=promo>{_LONG * 3}</div><aside>Hot</aside><aside>{_LONG * 2}</aside>",
    f"<article><p>+{_LONG}<div class=share>Tell a friend</div><p>+Why?<p>+{_LONG * 2}<div class=newsletter>{_LONG * 2}</div><p>+"
    f"A last word on the matter.<p>+{_LONG}<p>+Good.</article><div class=comments><p>{_LONG * 3}<p>Yes!<p>{_LONG}<p>No!</div>",
    f"<div>{'<a>Read more news</a> ' * 9}</div><div><p>+{_LONG}<p>+{_LONG * 2}</div><div>{'<a>Tag</a> ' * 15}</div>",
    # Nothing is marked on these pages: short blocks belong to the text if their neighbours are long.
    f"<div>Log in</div><div>Help</div><div><h1>+Rivers</h1><p>+{_LONG * 2}<p>+It rained.<p>+{_LONG}<p>+No.<p>+{_LONG * 3}</div><div>Top</div><div>Terms</div>",
    f"<div>Menu</div><div>A town paper since 1871</div><div>Search</div><h2>+Towns</h2><p>+{_LONG}<p>+So it was.<p>+{_LONG * 2}<p>+Why?<p>+{_LONG}<div>"
    "Print</div><div>Send</div><div>All rights reserved</div>",
    f"<nav>Go</nav><article><h1>+Boats</h1><p>+So.<p>+Yes.<p>+{_LONG}<p>+It was.<p>+Good.<p>+Two of them.<p>+Rain.</article><footer>Terms of use"
    f"</footer><nav>Top</nav><article><p>+No.<p>+Never.<p>+{_LONG * 2}<p>+Now.<p>+Then.</article><footer>{_LONG}</footer>",
    f"<h1>+Floods</h1><p>+{_LONG}</p><h2>+After the flood</h2><p>+{_LONG * 2}</p><h3>+Now</h3><p>+{_LONG}</p><p>Back</p><p>Next</p>",
    f"<p>Today</p><p>Weather</p><p>+{_LONG * 2}</p><p>+The end of it.</p><p>+{_LONG}</p><p>+Yes!</p><p>+{_LONG}</p><p>Share</p><p>More</p><p>Jobs</p>",
    "<article><ul><li>+<a>First source</a><li>+<a>Second source</a></ul></article><div>Sold out</div><div>Back</div>",
)


@lru_cache(maxsize=4)
def train_tree(pages: tuple[str, ...] = LABELLED_PAGES, depth: int = 6):
    """Decision tree by Gini impurity: ``(feature, limit, below, above)``, leaves are True or False."""
    rows = []
    for page in pages:
        blocks = split_blocks(page)
        rows += [(f, b.text.startswith("+")) for f, b in zip(block_features(blocks), blocks)]

    def impurity(some: list) -> float:
        yes = sum(label for _, label in some)
        return 2 * yes * (len(some) - yes) / len(some) if some else 0.0

    def grow(some: list, left: int):
        if not left or not impurity(some):
            return 2 * sum(label for _, label in some) >= len(some)
        best = None
        for feature in range(len(some[0][0])):
            values = sorted({f[feature] for f, _ in some})
            for low, high in zip(values, values[1:]):
                limit = (low + high) / 2
                cost = sum(impurity([r for r in some if (r[0][feature] <= limit) == side]) for side in (True, False))
                if best is None or cost < best[0] - 1e-9:
                    best = cost, feature, limit
        if best is None:
            return 2 * sum(label for _, label in some) >= len(some)
        _, feature, limit = best
        return (feature, limit, grow([r for r in some if r[0][feature] <= limit], left - 1),
                grow([r for r in some if r[0][feature] > limit], left - 1))

    return grow(rows, depth)


def is_main(features: tuple[float, ...], tree) -> bool:
    while not isinstance(tree, bool):
        feature, limit, below, above = tree
        tree = below if features[feature] <= limit else above
    return tree


def main_text(page: str, tree) -> str:
    """The blocks that the tree accepts, joined by single spaces."""
    blocks = split_blocks(page)
    return " ".join(b.text for b, f in zip(blocks, block_features(blocks)) if is_main(f, tree))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; all other columns stay, one of the same name is replaced
    (it must not be the html itself).

    A null, empty or textless page has an empty main text.  Broken markup is read as far as it
    goes: unclosed elements end with the page."""
    ship_package(pages.sparkSession)
    tree = train_tree()
    rows = pages.drop(text_col)
    place = rows.columns.index(html_col)
    schema = extended(rows, f"`{text_col}` string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[f.name for f in schema])

    return rows.mapInArrow(extract, schema)
