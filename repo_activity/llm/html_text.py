"""Main texts of web pages, from container paths that the pages of a host agree on.

Pages of one host share their layout. Each page scores its containers by the text they hold in
paragraphs, less what is in links. Containers are named by their path of tags and classes, with
digits left out so that numbered classes agree. Spark adds the scores up per host and path, the
best path wins, and every page is read again from that path. A page without the winning path uses
its own best container, so no page is lost. The best container is often a part of the article only,
so the text is taken from the article around it.

Within the chosen container everything stays but menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and reader comments. Blocks are joined by one space.

Defined cases: null or empty html, and html without a container, give what text there is or an
empty text. A url without a host belongs to the host "". Rows are kept as they are, repeated ones
too. Broken markup is read as far as it goes: an unclosed tag ends with its container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.words import steps

CONTAINERS = frozenset("html body main article section div table tbody tr td th ul ol dl nav header footer aside form".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figure figcaption br hr address caption thead tfoot summary details".split())
#: Never part of a text, whatever stands around them.
LEFT_OUT = frozenset("head nav header footer aside button select template iframe object svg dialog menu".split())
#: What is inside these is no markup.
RAW = frozenset("script style noscript textarea title".split())
#: Whole names in a class, id or role that mark what isn't the article. Names such as has-sidebar or
#: search-results only mention such a part.
ASIDE = re.compile(
    r"(?:(?:site|page|main|primary|secondary|left|right|top|bottom|post|entry|article)[-_]+)?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|side|footer|masthead|comments?|commentlist|replies|respond|disqus|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|signup|login|search|pagination|pager|toolbar|widget|site-header|page-header|contentinfo|complementary)"
    r"(?:[-_]+(?:area|section|wrapper|wrap|container|box|bar|block|list|links?|buttons?|icons?|form|menu|nav|thread|posts?|articles?|"
    r"unit|slot|banner|notice|primary|secondary|left|right|top|bottom|\d+))*")
#: Readers' comments can be longer than the article, and related posts can be article elements; neither makes them the article.
APART = re.compile(r"comment|replies|respond|disqus|related|recommended")
#: Elements whose text is an article's rather than a menu's or a notice's.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACES = re.compile(r"\s+")


@dataclass
class Container:
    """A container's path and the blocks of text at or below it, as a range of the page's blocks."""

    path: str
    start: int
    end: int = 0
    score: float = 0.0


@dataclass
class Page:
    blocks: list[str] = field(default_factory=list)
    #: By block: its length if it is an unlinked paragraph or heading, else that length below zero.
    prose: list[int] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)


@dataclass
class Aside:
    """A form or an element named as no part of the article, and the page's counts of prose and of main elements before it."""

    at: int
    apart: bool
    prose: int
    mains: int


def read_page(source: str, shown: frozenset[int] = frozenset()) -> Page:
    """The blocks of text of a page, without what is never part of it, and its containers.

    A form, or an element named like a sidebar or a notice, stays if it holds all article and main elements of the page or, on a
    page without them, most of its prose; the page is then read again with such elements, by their places, ``shown``.
    """
    page, parts = Page(), []
    stack: list[tuple[str, Container | Aside | None]] = []  # open containers, asides and left-out elements
    asides: list[tuple[Aside, int, int]] = []  # with the prose and main elements that they hold
    hidden = left_out = in_link = linked = at = prose = mains = 0
    block = ""

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                own = max(0, len(text) - 2 * linked)
                page.blocks.append(text)
                page.prose.append(len(text) if own and block in PROSE else -len(text))
                inner = [c for _, c in stack if c]
                for weight, container in zip((1.0, 0.5), reversed(inner)):
                    container.score += weight * own
            parts.clear()
        linked = 0

    def close(tag: str) -> None:
        nonlocal hidden, left_out
        if any(name == tag for name, _ in stack):
            while stack:
                name, opened = stack.pop()
                if isinstance(opened, Container):
                    opened.end = len(page.blocks)
                else:
                    hidden -= 1
                    if opened:
                        asides.append((opened, prose - opened.prose, mains - opened.mains))
                    else:
                        left_out -= 1
                if name == tag:
                    break

    while True:
        m = TAG.search(source, at)
        text = source[at : m.start() if m else len(source)]
        if text and not hidden:
            parts.append(text)
            linked += len(text) if in_link else 0
        if text and not left_out and not in_link and block in PROSE:
            prose += len(text.strip())
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not m[1]:
                end = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
            continue
        if tag == "a":
            in_link = not m[1]
        if tag in BLOCKS:
            if not hidden:
                close_block()
            if tag != "br":
                block = "" if m[1] else tag
        if m[1]:
            close(tag)
        elif tag in CONTAINERS or tag in LEFT_OUT or hidden and stack[-1][0] == tag:
            if m[3].endswith("/"):
                continue
            names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(m[3])}
            marks = [] if tag in ("html", "body", "main", "article") else [n for n in " ".join(names.values()).lower().split() if ASIDE.fullmatch(n)]
            named = marks or tag == "form"
            if tag in LEFT_OUT or left_out:
                stack.append((tag, None))
                hidden += 1
                left_out += 1
            elif hidden or named and m.start() not in shown:
                stack.append((tag, Aside(m.start(), not named or any(map(APART.search, marks)), prose, mains)))
                hidden += 1
                mains += tag in ("main", "article")
            else:
                above = next((c.path for _, c in reversed(stack) if c), "")
                kind = ".".join([tag, *sorted(re.sub(r"\d+", "", names.get("class", "")).split())])
                container = Container(f"{above}/{kind}", len(page.blocks))
                page.containers.append(container)
                stack.append((tag, container))
                mains += tag in ("main", "article")
    close_block()
    while stack:
        close(stack[-1][0])
    more = {a.at for a, own, held in asides if not a.apart and (held == mains if mains else 2 * own > prose)} - shown
    return read_page(source, shown | more) if more else page


def votes(page: Page) -> dict[str, float]:
    """A page's vote for each of its paths: the share of its text that the path's containers hold."""
    scores: dict[str, float] = defaultdict(float)
    for c in page.containers:
        scores[c.path] += c.score
    most = sum(scores.values())
    return {path: s / most for path, s in scores.items() if s > 0}


def article_path(page: Page, path: str) -> str:
    """The path of the article around a container: the nearest article or main element, or else the highest
    container whose text beside it is mostly prose."""
    kinds = path.split("/")
    above = ["/".join(kinds[:i]) for i in range(len(kinds), 1, -1)]
    for outer in above:
        if re.match(r"(?:article|main)(?:\.|$)", outer.rsplit("/", 1)[1]):
            return outer
    inside: dict[str, set[int]] = {p: set() for p in above}
    for c in page.containers:
        if c.path in inside:
            inside[c.path].update(range(c.start, c.end))
    return next((outer for outer in reversed(above) if sum(page.prose[i] for i in inside[outer] - inside[path]) > 0), path)


def main_text(page: Page, path: str | None) -> str:
    """The text of the article at a path, or at the page's own best path, or all text if there is no container."""
    own = votes(page)
    if path not in own:
        path = max(own, key=lambda p: (own[p], p), default=None)
    if path is None:
        return " ".join(page.blocks)
    path = article_path(page, path)
    out, at = [], 0
    for c in page.containers:
        if c.path == path and c.end > at:
            out += page.blocks[max(at, c.start) : c.end]
            at = c.end
    return " ".join(out)


def host_paths(pages: DataFrame) -> DataFrame:
    """The path that each host's pages agree on: host, path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            found: dict[tuple, float] = defaultdict(float)
            for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                for path, vote in votes(read_page(source or "")).items():
                    found[host, path] += vote
            keys = list(found)
            yield pa.RecordBatch.from_pydict({"host": pa.array([h for h, _ in keys], pa.string()), "path": pa.array([p for _, p in keys], pa.string()),
                                              "vote": pa.array([found[k] for k in keys], pa.float64())})

    # Votes are rounded before they are added, so that their order can't change a sum.
    summed = (pages.select("host", "html").mapInArrow(run, "host string, path string, vote double")
              .groupBy("host", "path").agg(F.sum(F.round(F.col("vote") * 1e6).cast("long")).alias("votes")))
    return summed.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text."""
    named = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit("")).alias("host"))
    paths = host_paths(named)

    @F.pandas_udf("string")
    def text(sources, path):
        return sources.combine(path, lambda s, p: main_text(read_page(s or ""), p))

    return named.join(paths, "host", "left").withColumn("text", text("html", "path")).drop("html", "path", "host")
