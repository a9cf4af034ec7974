"""Main text of web pages from a tree-structured graphical model over the DOM.

Each element is part of the page's frame, of its content, or of something aside
from it (menus, adverts, comments). How likely an element's tag, names and text
are for each of the three, and how likely a child's kind is given its parent's,
is learned from labelled pages. Text directly in the body, or beside a menu or
footer, is judged like an element of its own, as the article itself may stand there. Messages passed up
and down the tree (sum-product) then give each element's probability of being
content, with all the evidence of the page in it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from preciario.llm.labelled_pages import labelled_pages
from preciario.llm.rows import map_column

FRAME, CONTENT, ASIDE = range(3)
KINDS = {"content": CONTENT, "aside": ASIDE}
SMOOTHING = 0.002
# Features less telling than this, such as being a paragraph, don't decide between content and what is aside:
# a page has many of them, and together they would outweigh one clear sign.
TELLING = 8

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""(class|id|role|part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements inside a line of text; they don't part it into blocks.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr link meta param source track".split())
# Elements that always frame a page, whatever stands in them.
FRAMES = {"page", "html", "body"}
# Elements that show that the one around them frames the page.
FRAMED = {"nav", "footer"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose text a page never shows as text.
UNSEEN = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I) for tag in "script style title textarea noscript iframe template svg math object video audio canvas".split()}
# Of those, the ones that a slash at the tag's end leaves empty, and such an end. A slash in an unquoted value belongs to the value.
FOREIGN = {"svg", "math"}
CLOSED = re.compile(r"""(?:=\s*(?:"[^"]*"|'[^']*'|[^\s"']\S*)|[^=/]|/(?!\Z))*+/""")
# What an opening element closes, if it is still open: itself a sibling, or a paragraph.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Page(NamedTuple):
    """Elements in page order, each after its parent, and the text blocks with the element they stand in.

    A block directly in one of ``FRAMES``, or beside one of ``FRAMED``, has an
    element of its own, with a "loose" feature only.
    """

    parents: list[int]
    features: list[list[str]]
    parts: list[str | None]
    blocks: list[tuple[int, str]]


def reads_as(length: int, linked: int) -> str:
    return "links" if 2 * linked > length else "long text" if length > 60 else "short text"


def parse(source: str) -> Page:
    """The page's tree, for any input: unclosed, misplaced and cut-off tags included."""
    parents, features, parts, blocks = [-1], [["tag page"]], [None], []
    tags, stack, line, read = ["page"], [0], [], []
    linked, own = Counter(), Counter()
    links = at = length = in_links = 0
    mark = None

    def add_loose(above: int, kind: str, part: str | None) -> int:
        parents.append(above)
        features.append([f"loose {kind}"])
        parts.append(part)
        tags.append("")
        return len(parents) - 1

    def end_block() -> None:
        nonlocal length, in_links, mark
        text = " ".join(html.unescape("".join(line)).split())
        node = stack[-1]
        if text and tags[node] in FRAMES:
            node = add_loose(node, reads_as(length, in_links), mark)
        elif length:
            own[node] += length
            linked[node] += in_links
        if text:
            blocks.append((node, text))
            read.append(reads_as(length, in_links))
        line.clear()
        length = in_links = 0
        mark = None

    def say(text: str) -> None:
        nonlocal length, in_links
        line.append(text)
        size = len(text.strip())
        length += size
        in_links += size * (links > 0)

    while found := TOKEN.search(source, at):
        say(source[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in UNSEEN and not found["end"]:
            if tag in FOREIGN and CLOSED.fullmatch(found["rest"]):
                continue
            closing = UNSEEN[tag].search(source, at)
            at = closing.end() if closing else len(source)
        elif tag in INLINE:
            links = max(0, links + (-1 if found["end"] else 1)) if tag == "a" else links
            if tag == "br":
                line.append(" ")
            elif "part=" in found["rest"]:
                mark = next((a or b or c for k, a, b, c in ATTRIBUTE.findall(found["rest"]) if k.lower() == "part"), None)
        elif tag:
            end_block()
            links = 0
            if found["end"]:
                if tag in (tags[i] for i in stack[1:]):
                    while tags[stack.pop()] != tag:
                        pass
                continue
            while len(stack) > 1 and (tags[stack[-1]] == "p" or tags[stack[-1]] in SIBLINGS.get(tag, ())):
                stack.pop()
            named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(found["rest"])}
            if tag in EMPTY:
                continue
            signs = {f"name {w.lower()}" for k in ("class", "role") for w in NAME.findall(named.get(k, ""))}
            # Sites make the ids of headings and of an article's sections from their titles, so these are ordinary words.
            if tag not in HEADINGS:
                sign = "section" if tag == "section" and "article" in (tags[i] for i in stack) else "name"
                signs |= {f"{sign} {w.lower()}" for w in NAME.findall(named.get("id", ""))}
            parents.append(stack[-1])
            features.append([f"tag {tag}", *(sorted(signs) if tag not in FRAMES else [])])
            parts.append(named.get("part"))
            tags.append(tag)
            stack.append(len(parents) - 1)
    say(source[at:])
    end_block()
    framing = {parents[node] for node, tag in enumerate(tags) if tag in FRAMED}
    for i, (node, text) in enumerate(blocks):
        if node in framing:
            own.pop(node, None)
            blocks[i] = add_loose(node, read[i], None), text
    for node, length in own.items():
        features[node].append(reads_as(length, linked[node]))
    return Page(parents, features, parts, blocks)


class Potentials(NamedTuple):
    """``seen[feature]`` and ``child[parent kind]`` hold a factor for each of the three kinds."""

    seen: dict[str, tuple[float, ...]]
    child: list[list[float]]


def train(pages: list[str]) -> Potentials:
    """Smoothed shares of each feature and of each parent-child pair, from pages with ``part`` marks."""
    kinds, pairs, seen = Counter(), Counter(), defaultdict(Counter)
    for page in map(parse, pages):
        known = [FRAME]
        for node in range(1, len(page.parents)):
            above = known[page.parents[node]]
            known.append(KINDS.get(page.parts[node], above))
            pairs[above, known[node]] += 1
            kinds[known[node]] += 1
            for feature in page.features[node]:
                seen[feature][known[node]] += 1
    every = range(3)

    def factors(counts: Counter) -> tuple[float, ...]:
        frame, content, aside = ((counts[k] + SMOOTHING) / (kinds[k] + 1) for k in every)
        if 1 / TELLING < content / aside < TELLING:
            content = aside = (content * aside) ** 0.5
        return frame, content, aside

    return Potentials(
        {feature: factors(counts) for feature, counts in seen.items()} | {f"tag {tag}": (1.0, 0.0, 0.0) for tag in FRAMES},
        [[(pairs[a, k] + SMOOTHING) / (sum(pairs[a, x] for x in every) + 1) for k in every] for a in every],
    )


def scaled(a: float, b: float, c: float) -> tuple[float, float, float]:
    most = max(a, b, c)
    return a / most, b / most, c / most


def content_marginals(page: Page, potentials: Potentials) -> list[float]:
    """Each element's probability of being content, by one pass up the tree and one down."""
    seen, child = potentials
    count = len(page.parents)
    belief = [(1.0, 1e-6, 1e-6)] + [(1.0, 1.0, 1.0)] * (count - 1)
    for node in range(1, count):
        for feature in page.features[node]:
            if feature in seen:
                belief[node] = scaled(*(x * y for x, y in zip(belief[node], seen[feature])))
    upward = [(1.0, 1.0, 1.0)] * count
    for node in range(count - 1, 0, -1):
        a, b, c = belief[node]
        upward[node] = scaled(*(t[0] * a + t[1] * b + t[2] * c for t in child))
        above = page.parents[node]
        belief[above] = scaled(*(x * y for x, y in zip(belief[above], upward[node])))
    for node in range(1, count):  # parents come first, so theirs is complete
        a, b, c = (x / y for x, y in zip(belief[page.parents[node]], upward[node]))
        x, y, z = belief[node]
        belief[node] = scaled(*(v * (a * child[0][k] + b * child[1][k] + c * child[2][k]) for k, v in enumerate((x, y, z))))
    return [b[CONTENT] / sum(b) for b in belief]


def main_text(source: str | None, potentials: Potentials) -> str:
    """The blocks of text whose element is more likely content than not, joined by line ends."""
    page = parse(source or "")
    if all(own[0].startswith("loose") for own in page.features[1:]):  # a text without any element is all there is to read
        return "\n".join(text for _, text in page.blocks)
    content = content_marginals(page, potentials)
    return "\n".join(text for node, text in page.blocks if content[node] > 0.5)


def extract_text(pages: DataFrame, labelled: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` (main text of ``html``; empty if there is none) and ``n_chars`` to each page.

    ``labelled`` are training pages with ``part`` marks; by default those of
    this package. Null pages count as empty. Columns already called so are replaced.
    """
    potentials = train(labelled or labelled_pages())

    def work(sources: list[str | None]) -> list[list]:
        texts = [main_text(s, potentials) for s in sources]
        return [texts, [len(t) for t in texts]]

    return map_column(pages, "html", "text string, n_chars long", work, keep)
