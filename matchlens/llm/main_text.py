"""Main text of web pages by a tree-structured graphical model over the page's elements.

A page is a tree of block elements with blocks of text as leaves.  Every node is
content or not; the model has a potential for each parent and child, by the
child's marks (tag and class names of articles, menus, adverts and the like) and
by whether the parent lies in a marked part, and one for each unmarked node's
look (its tag, or a text's length and share of links).  Names such as ``sidebar``
or ``comments`` mark page furniture however much prose it holds, as long as the page
has an article or some other prose outside such parts.  If it has none, the name was
misleading: the named part with most prose is read like any other.  Sum-product messages
passed from the leaves up and from the root down give each text's exact
probability of being content.

Potentials are counts from labelled pages.  Pages label themselves where authors
mark their article: what lies in ``article`` or ``main`` is content, what lies in
menus, footers, adverts and the like is not.  What unmarked nodes look like in
either is carried over to pages without such marks.

Null html gives an empty text.  Pages are read whole, however long or broken.
An empty table gives no rows; without labelled pages the priors decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|textarea|iframe)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    # Drawings and templates go only if they are closed before the next one starts.
    r"|<svg(?=[\s>])[^<>]*+(?<!/)>(?:(?!<svg[\s/>]).)*?</svg\s*>"
    r"|<template(?=[\s>])[^<>]*+>(?:(?!<template[\s>]).)*?</template\s*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-zA-Z!?][^<>]*+>",
    re.S | re.I,
)
BLOCKS = frozenset(
    "html head title body article main section div nav header footer aside form menu dialog fieldset legend select "
    "option button label p pre blockquote address h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot "
    "tr th td figure figcaption details summary hr".split()
)
#: Elements that end when another of the same group starts beside them.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}
}
KEEPS_OPEN = frozenset("ul ol dl table select".split())
INSIDE_P = frozenset("button label select option".split())
CHROME_TAGS = frozenset("head title nav footer aside form menu dialog fieldset select option button label".split())
CHROME_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget related "
    "recommended recommendations share sharing social comment comments respond reply replies discussion disqus footer "
    "masthead topbar toolbar login signup subscribe subscription newsletter search pagination pager legal copyright "
    "contentinfo complementary".split()
)
CONTENT_WORDS = frozenset("article articlebody post entry story content main maincontent".split())
NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PAGE, CHROME, ARTICLE, HEADING, PARAGRAPH, LIST, PLAIN, NAMED = range(8)
KIND_OF = {"html": PAGE, "body": PAGE, "p": PARAGRAPH, "pre": PARAGRAPH, "blockquote": PARAGRAPH, "ul": LIST, "ol": LIST, "li": LIST}
KIND_OF |= {f"h{i}": HEADING for i in range(1, 7)}
TEXTS = 8
KINDS = TEXTS + 5 * 3 * 2
#: Chance that a child is content, before any page is counted, by [parent in a marked part]
#: [child unmarked, chrome, article or named like chrome][parent is content].
PRIOR = np.array([
    [[0.3, 0.9], [0.001, 0.001], [0.9, 0.999], [0.0001, 0.0001]],
    [[0.00001, 0.99999], [0.00001, 0.001], [0.001, 0.999], [0.00001, 0.0001]],
])
#: Characters of prose outside named parts that make a page's body, where no article is marked.
BODY = 200
#: Share of an even spread in the look of nodes, so that looks the sample lacks decide little.
EVEN = 0.3


def element_kind(tag: str, attributes: str, in_article: bool) -> int:
    """What an element's tag and its class, id and role names say about it."""
    if tag in ("html", "body"):
        return PAGE
    if tag in ("article", "main"):
        return ARTICLE
    words = set()
    if attributes and "=" in attributes and not (in_article and KIND_OF.get(tag) == HEADING):
        for names in NAMES.finditer(attributes):
            found = {w.lower() for w in WORD.findall(names[1])}
            # Sections of an article have ids made from their titles, such as related-work.
            if not (in_article and tag == "section" and names[0][:2].lower() == "id" and found - CHROME_WORDS):
                words |= found
    header = tag == "header" or "header" in words
    if tag in CHROME_TAGS or (header and not in_article and not words & (CONTENT_WORDS | CHROME_WORDS)):
        return CHROME
    if words & CHROME_WORDS:
        return NAMED
    if words & CONTENT_WORDS and not header and tag in ("div", "section", "td"):
        return ARTICLE
    return KIND_OF.get(tag, PLAIN)


def text_kind(text: str, linked: int) -> int:
    """A text's length, share of links and whether it ends like a sentence."""
    size = min(4, len(text) // 20 if len(text) < 60 else 3 + (len(text) >= 200))
    share = 0 if not linked else 1 if linked * 2 < len(text) else 2
    return TEXTS + (size * 3 + share) * 2 + (text[-1] in ".!?:;\"'")


def child_marks(kind: int) -> int:
    return {CHROME: 1, ARTICLE: 2, NAMED: 3}.get(kind, 0)


def parse(html: str | None) -> tuple[list[int], list[int], dict[int, str]]:
    """The page's tree: kind and parent of every node in page order, and the text of its leaves."""
    html = html or ""
    kinds, parents, texts = [PAGE], [0], {}
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    unclosed: Counter = Counter()
    pieces: list[str] = []
    link, linked, at = False, 0, 0

    def close_text():
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            texts[len(kinds)] = text
            kinds.append(text_kind(text, linked))
            parents.append(stack[-1][1])
        pieces.clear()
        linked = 0

    def close(names: set[str], kept_open: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``names`` with all that is in it, unless one that keeps it open comes first."""
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in kept_open:
                return
            if stack[depth][0] in names:
                unclosed.subtract(n for n, _, _ in stack[depth:])
                del stack[depth:]
                return

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            pieces.append(html[at : tag.start()])
            linked += link * (tag.start() - at)
        at = tag.end()
        name = tag[3]
        if not name:
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "a":
                link = not tag[2]
            elif name == "br":
                pieces.append(" ")
            continue
        if pieces:
            close_text()
        if tag[2]:
            if unclosed[name]:
                close({name})
            continue
        if stack[-1][0] == "p" and name not in INSIDE_P:
            close({"p"})
        if name in ENDED_BY and any(unclosed[n] for n in ENDED_BY[name]):
            close(ENDED_BY[name], KEEPS_OPEN)
        if name == "hr":
            continue
        kind = element_kind(name, tag[4], stack[-1][2])
        parents.append(stack[-1][1])
        stack.append((name, len(kinds), stack[-1][2] or kind == ARTICLE))
        unclosed[name] += 1
        kinds.append(kind)
    pieces.append(html[at:])
    close_text()
    return kinds, parents, texts


def own_labels(kinds: list[int], parents: list[int]) -> list[int | None]:
    """Labels that the page's own marks give: 1 content, 0 not, None where neither is marked."""
    labels: list[int | None] = [0]
    for kind, parent in zip(kinds[1:], parents[1:], strict=True):
        above = labels[parent] if kinds[parent] != PAGE else None
        if kind == CHROME or kind == PAGE:
            labels.append(0)
        elif kind == ARTICLE:
            labels.append(0 if above == 0 else 1)
        elif kind == NAMED:
            labels.append(0 if above == 0 else None)
        else:
            labels.append(above)
    return labels


def marked_parts(kinds: list[int], parents: list[int]) -> list[bool]:
    """Whether each node is marked or lies in a marked part of the page."""
    marked = [False]
    for kind, parent in zip(kinds[1:], parents[1:], strict=True):
        marked.append(marked[parent] or kind in (CHROME, ARTICLE, NAMED))
    return marked


def without_misleading_names(kinds: list[int], parents: list[int], texts: dict[int, str]) -> list[int]:
    """The kinds, with named parts that turn out to be the page's body as plain ones.

    Prose is what lies outside all named parts and tags of page furniture.  While there
    is neither a text in a marked article nor enough prose, the named part that holds
    most prose is taken for the body.
    """
    above = [0] * len(kinds)  # the innermost named part, page furniture or page that holds each node
    in_article = [False] * len(kinds)
    prose: Counter = Counter()
    for node in range(1, len(kinds)):
        parent = parents[node]
        apart = kinds[parent] in (NAMED, CHROME)
        above[node] = parent if apart else above[parent]
        in_article[node] = not apart and (in_article[parent] or kinds[parent] == ARTICLE)
        text = texts.get(node, "")
        if text and in_article[node]:
            prose[above[node]] += BODY
        elif kinds[node] >= TEXTS + 3 * 6 and (kinds[node] - TEXTS) // 2 % 3 == 0:  # 60 characters or more without a link
            prose[above[node]] += len(text)
    inner: dict[int, list[int]] = {}
    whole = prose.copy()
    for node in range(len(kinds) - 1, 0, -1):
        if kinds[node] == NAMED and whole[node]:
            inner.setdefault(above[node], []).append(node)
            whole[above[node]] += whole[node]
    kinds, body, open_parts = list(kinds), prose[0], inner.get(0, [])
    while body < BODY and open_parts:
        chosen = max(open_parts, key=lambda n: (whole[n], -n))
        kinds[chosen] = PLAIN
        body += prose[chosen]
        open_parts = [n for n in open_parts if n != chosen] + inner.get(chosen, [])
    return kinds


def count_labels(pages: Iterator[str | None]) -> Counter:
    """How often the pages' own labels occur per edge (marked part, child's marks, labels) and per look."""
    seen: Counter = Counter()
    for html in pages:
        kinds, parents, _ = parse(html)
        labels, marked = own_labels(kinds, parents), marked_parts(kinds, parents)
        for kind, parent, label in zip(kinds[1:], parents[1:], labels[1:], strict=True):
            if label is not None:
                seen[-1, kind, 0, label] += 1
                if labels[parent] is not None:
                    seen[int(marked[parent]), child_marks(kind), labels[parent], label] += 1
    return seen


def potentials(counts: list[tuple[tuple[int, int, int, int], int]]) -> tuple[np.ndarray, np.ndarray]:
    """Edges [marked part, child's marks, parent's label, child's label] and looks [label, kind]."""
    edges, looks = np.stack([1 - PRIOR, PRIOR], axis=-1), np.full((2, KINDS), 1e-9)
    for (part, i, above, label), n in counts:
        if part < 0:
            looks[label, i] += n
        else:
            edges[part, i, above, label] += n
    looks = (1 - EVEN) * looks / looks.sum(axis=1, keepdims=True) + EVEN / KINDS
    return edges / edges.sum(axis=-1, keepdims=True), looks


def train(pages: DataFrame, max_pages: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """The potentials counted over about ``max_pages`` pages."""
    rate = min(1.0, max_pages / max(1, pages.count()))
    drawn = F.shiftrightunsigned(F.xxhash64("page_id", F.lit("sample")), 11) <= int(rate * 2**53)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*key, n) for key, n in count_labels(batch["html"]).items()], columns=["part", "i", "above", "label", "n"])

    counts = pages.where(drawn).select("html").mapInPandas(count, "part int, i int, above int, label int, n long")
    summed = counts.groupBy("part", "i", "above", "label").agg(F.sum("n")).collect()  # at most a hundred rows
    return potentials([(tuple(row[:4]), row[4]) for row in summed])


def content_marginals(kinds: list[int], parents: list[int], edges: list, looks: list) -> list[float]:
    """Each node's exact probability of being content: messages up the tree, then down."""
    marked = marked_parts(kinds, parents)  # there the look has no say
    off = [1.0 if m else looks[0][k] for k, m in zip(kinds, marked, strict=True)]
    on = [1.0 if m else looks[1][k] for k, m in zip(kinds, marked, strict=True)]
    between = [edges[marked[p]][child_marks(k)] for k, p in zip(kinds, parents, strict=True)]
    up_off, up_on = [1.0] * len(kinds), [1.0] * len(kinds)
    for i in range(len(kinds) - 1, 0, -1):
        parent, ((a, b), (c, d)) = parents[i], between[i]
        up_off[i], up_on[i] = a * off[i] + b * on[i], c * off[i] + d * on[i]
        new_off, new_on = off[parent] * up_off[i], on[parent] * up_on[i]
        off[parent], on[parent] = new_off / (new_off + new_on), new_on / (new_off + new_on)
    found = [0.0]  # the page as a whole is not content
    for i in range(1, len(kinds)):
        above, ((a, b), (c, d)) = found[parents[i]], between[i]
        rest_off, rest_on = (1 - above) / up_off[i], above / up_on[i]
        here_off, here_on = (rest_off * a + rest_on * c) * off[i], (rest_off * b + rest_on * d) * on[i]
        found.append(here_on / (here_on + here_off))
    return found


def extract(html: str | None, edges: list, looks: list) -> str:
    """The page's content texts, in order, with an empty line between them."""
    kinds, parents, texts = parse(html)
    kinds = without_misleading_names(kinds, parents, texts)
    marginals = content_marginals(kinds, parents, edges, looks)
    return "\n\n".join(text for node, text in texts.items() if marginals[node] >= 0.5)


def main_texts(pages: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    edges, looks = (part.tolist() for part in model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [extract(html, edges, looks) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return read.mapInPandas(apply, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, by a model learned from pages that mark their article."""
    pages = read_table(spark, tables_dir, "pages")
    return main_texts(pages, train(pages))
