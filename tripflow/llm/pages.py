"""Main text of web pages by the text that each tag path carries.

A page is read into text nodes, each under a path of tags from the root. Paths
that carry much text and punctuation per node hold content; menus and notes do
not. The scores are smoothed over paths that follow one another and compared
with the spread within the page. Tags and class names of things beside the
article lower the score of what is in them, unless they frame the whole page.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches

NAME = regex.compile(r"(/?)([a-zA-Z][^\s/>]*)")
STOP = regex.compile(r"[>\"']")
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
INLINE = {"a", "abbr", "b", "bdi", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u", "var"}
CLOSING = {"p", "li", "tr", "td", "th", "dt", "dd"}  # these end an open one of their kind
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold a part of a text rather than a whole one.
PARTS = {"p", "li", "blockquote", "pre", "td", "th", "tr", "table", "tbody", "ul", "ol", *HEADINGS, *INLINE}
# Words in a class, id or role that mark something beside the article.
MARKED = regex.compile(
    r"(?<![a-z])(?<!\b(?:has|with|no)[-_])(?:ad|ads|advert|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored|subscribe|teaser|widget)(?![a-z])"
)
NAMED = regex.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.I)
BESIDE = 0.001  # what a mark leaves of a score
PUNCTUATION = regex.compile(r"[.,;:!?…。，、]")
SPACE = regex.compile(r"\s+")


@dataclass
class Page:
    """Elements by number, each after the one around it, and the text nodes as (element, block, text, is a link)."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    marked: list[bool] = field(default_factory=lambda: [False])
    nodes: list[tuple[int, int, str, bool]] = field(default_factory=list)


def tag_end(html: str, at: int, last: dict[str, int]) -> int:
    """Where the tag that is open at ``at`` ends; quotes may hold ">", unless they are never closed. -1 if it never ends."""
    while at <= last[">"]:
        stop = STOP.search(html, at)
        if stop[0] == ">":
            return stop.start()
        if stop.start() >= last[stop[0]]:
            return html.find(">", stop.end())
        at = html.index(stop[0], stop.end()) + 1
    return -1


def read(html: str) -> Page:
    """Elements and visible text of a page, in time proportional to its length.

    Unclosed elements end with the one around them; a tag that never ends is text.
    """
    page, stack, outer, opened = Page(), [0], [0], Counter()  # outer: places in the stack that are no inline elements
    last = {c: html.rfind(c) for c in ">\"'"}
    lower, unseen = None, set()
    block = at = begun = 0

    def add(text: str) -> None:
        if text:
            page.nodes.append((stack[-1], block, unescape(text), opened["a"] > 0))

    def close(depth: int) -> None:
        for element in stack[depth:]:
            opened[page.tags[element]] -= 1
        del stack[depth:]
        while outer[-1] >= depth:
            outer.pop()

    while (at := html.find("<", at)) >= 0:
        name = NAME.match(html, at + 1)
        if not name and html[at + 1 : at + 2] not in ("!", "?"):
            at += 1
            continue
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4) + 2
            end = end if end > 1 else len(html)
        else:
            end = tag_end(html, name.end(), last) if name else html.find(">", at)
            if end < 0:
                break
        add(html[begun:at])
        at = begun = end + 1
        if not name:
            continue
        tag = name[2].lower()
        if tag == "br":
            add(" ")
        block += tag not in INLINE and tag != "br"
        if name[1]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if page.tags[stack[i]] == tag))
        elif tag in HIDDEN:
            lower = html.lower() if lower is None and html.isascii() else lower
            if tag not in unseen:
                found = lower.find(f"</{tag}", at) if lower is not None else getattr(regex.compile(f"</{tag}", regex.I).search(html, at), "start", lambda: -1)()
                if found < 0:
                    unseen.add(tag)
            stop = -1 if tag in unseen else html.find(">", found)
            at = begun = stop + 1 if stop >= 0 else len(html)
        elif tag not in VOID and html[end - 1] != "/":
            if tag in CLOSING and page.tags[stack[outer[-1]]] == tag:
                close(outer[-1])
            names = " ".join(filter(None, (x for m in NAMED.finditer(html, name.end(), end) for x in m.groups()))).lower()
            page.tags.append(tag)
            page.parents.append(stack[-1])
            page.marked.append(tag in ASIDE or (tag not in {"html", "body", "article", "main"} and bool(MARKED.search(names))))
            if tag not in INLINE:
                outer.append(len(stack))
            stack.append(len(page.tags) - 1)
            opened[tag] += 1
    add(html[begun:])
    return page


def sums_within(page: Page, own: np.ndarray) -> np.ndarray:
    """Per element the sum over it and all elements inside it."""
    sums = own.tolist()
    for element in range(len(sums) - 1, 0, -1):
        sums[page.parents[element]] += sums[element]
    return np.array(sums)


def weights(page: Page, text: np.ndarray) -> list[float]:
    """Per element what its marks and those around it leave of a score.

    A marked element that holds most of the text and every leading element is
    the frame of the page, and its mark says nothing.
    """
    held = sums_within(page, text)
    leading = sums_within(page, np.array([tag in {"h1", "main", "article"} for tag in page.tags], float))
    out = [1.0]
    for element in range(1, len(page.tags)):
        frame = 2 * held[element] >= held[0] and leading[element] == leading[0]
        out.append(out[page.parents[element]] * (BESIDE if page.marked[element] and not frame else 1))
    return out


def path_scores(page: Page, weight: list[float]) -> tuple[list[int], np.ndarray]:
    """The tag path of every element, and per path its smoothed text and punctuation ratios, multiplied and weighted."""
    known, path = {}, [0]
    for element in range(1, len(page.tags)):
        path.append(known.setdefault((path[page.parents[element]], page.tags[element], weight[element]), len(known) + 1))
    sums: dict[int, list[float]] = {}
    for element, _, text, linked in page.nodes:
        size = len(text.strip())
        if size:
            own = sums.setdefault(path[element], [0.0, 0.0, 0.0, weight[element]])
            own[0] += 0 if linked else size
            own[1] += 0 if linked else len(PUNCTUATION.findall(text))
            own[2] += 1
    scores = np.zeros(len(known) + 1)
    if sums:
        text, marks, count, factor = np.array(list(sums.values())).T

        def smooth(x: np.ndarray) -> np.ndarray:
            return np.convolve(np.pad(x, 1, mode="edge"), [0.125, 0.75, 0.125], "valid")

        scores[list(sums)] = smooth(text / count) * (1 + smooth(marks / count)) * factor * (text > 0)
    return path, scores


def content_nodes(page: Page, threshold: float) -> list[int]:
    """Numbers of the text nodes that make up the article.

    Nodes on paths whose score reaches ``threshold`` times the spread of all
    scores are content. With them come the short texts in the same container
    and the headings right before them. If article elements hold most of the content,
    the rest of the page is left out.
    """
    sizes = np.zeros(len(page.tags))
    for element, _, text, linked in page.nodes:
        sizes[element] += 0 if linked else len(text.strip())
    weight = weights(page, sizes)
    path, scores = path_scores(page, weight)
    if not scores.any():
        return []
    chosen = (scores > 0) & (scores >= threshold * scores[scores > 0].std())
    container = [0]
    article = [0]  # the outermost article around each element, or 0
    for element in range(1, len(page.tags)):
        above, tag = page.parents[element], page.tags[element]
        container.append(container[above] if tag in PARTS else element)
        article.append(article[above] or (element if tag == "article" and weight[element] == max(weight) else 0))
    content = np.array([chosen[p] for p in path]) * sizes * weight
    inside = np.array(article) > 0
    only_articles = 2 * content[inside].sum() >= content.sum()
    full = {(container[e], weight[e]) for e in np.flatnonzero(content) if inside[e] or not only_articles}
    kept, headings = [], []
    for number, (element, _, text, _) in enumerate(page.nodes):
        if only_articles and not inside[element]:
            continue
        if chosen[path[element]] or (container[element], weight[element]) in full:
            kept += [*headings, number]
            headings = []
        elif page.tags[element] in HEADINGS and weight[element] == max(weight):
            headings.append(number)
        elif text.strip():
            headings = []
    return kept


def main_text(html: str | None, threshold: float = 0.5) -> str:
    """The article's blocks in page order, each with single spaces, joined by one space; empty if there is none."""
    page = read(html or "")
    blocks: dict[int, list[str]] = defaultdict(list)
    for number in content_nodes(page, threshold):
        _, block, text, _ = page.nodes[number]
        blocks[block].append(text)
    return " ".join(filter(None, (SPACE.sub(" ", "".join(b)).strip() for b in blocks.values())))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every row; pages without html or article have an empty text."""
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]

    def make():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [main_text(h) for h in batch.column(1).to_pylist()]
            return {"id": batch.column(0), "url": batch.column(2), "text": texts, "n_chars": [len(t) for t in texts]}

        return work

    source = pages.select(F.col(id_col), F.col(html_col).cast("string"), F.col(url_col))
    return map_batches(source, make, f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string, n_chars long")
