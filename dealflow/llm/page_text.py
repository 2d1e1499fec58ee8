"""Main text of web pages, found by a tree-structured graphical model over the DOM.

Every block of a page and every run of text in it is a node that either belongs
to the main text or does not. What a node looks like speaks for or against it:
its tag, the words in its class and id, those of the blocks around it, and length,
links and punctuation of its text. A parent and its child tend to agree. The
sum-product algorithm passes messages up and down the tree, which gives each node
its exact marginal probability given the whole page; runs of text above one half
make up the result.

The weights are learnt from labelled pages by maximum likelihood, with the same
messages. The layouts that come with the library serve as default; pages in which
``data-main`` and ``data-off`` mark main text and what lies in it but does not
belong to it can be added for the sites at hand.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.tables import read_table

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Pages often leave these out; the root stands for them.
WHOLE = frozenset("html head body".split())
# Their text is never shown as prose.
HIDDEN = frozenset(
    "audio button canvas iframe noscript object optgroup option script select style svg template textarea title video".split()
)
# An opening tag ends an open element of the second column, unless an element of the third lies between.
_CELLS = frozenset("table td th caption button object template".split())
ENDS = {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split()) | _CELLS),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"]) | _CELLS),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"]) | _CELLS),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
# Tags whose meaning a page can also express by a plain div.
SECTIONS = frozenset("article aside footer header main nav section".split())
# Tags that say something about all they hold; lists and tables occur everywhere.
SPEAKING = SECTIONS | frozenset("address dialog dir fieldset form menu".split())

_P, _TABLE, _NONE = frozenset("p"), frozenset(["table"]), frozenset()

# A tag, a comment or a declaration. A tag whose quotes do not match ends at the next ">".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <(?P<broken_slash>/?)(?P<broken>[a-zA-Z][^\s/>]*+)[^>]*+>?
    | <[!?/][^>]*+>?""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Text of these is no markup; it lasts to their own end tag.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in ("script", "style", "textarea", "title")}
# Names that pages give to the element with their main text.
MAIN_NAMES = [
    "", "post", "entry", "article", "content", "story", "text", "body", "main", "article-body", "article-content",
    "post-content", "entry-content", "page-content", "main-content", "story-text", "post-body", "blog-post", "news-text",
]
WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")


@dataclass
class Page:
    """The nodes of a page, parents before children. ``own`` features speak about the node, ``passed`` about all below it."""

    parent: list[int] = field(default_factory=list)
    own: list[list[str]] = field(default_factory=list)
    passed: list[list[str]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    label: list[int] = field(default_factory=list)

    def add(self, parent: int, own: list[str], passed: list[str], text: str | None, label: int) -> int:
        self.parent.append(parent)
        self.own.append(own)
        self.passed.append(passed)
        self.text.append(text)
        self.label.append(label)
        return len(self.parent) - 1


class _Builder:
    """Builds the nodes of a page, as forgiving as browsers are.

    ``words`` and ``sections`` tell whether classes and the tags of ``SECTIONS`` may be used.
    """

    def __init__(self, words: bool, sections: bool):
        self.words, self.sections = words, sections
        self.page = Page()
        root = self.page.add(-1, ["page"], [], None, 0)
        # Open blocks: tag, node, whether its text is hidden, label.
        self.open: list[tuple[str, int, bool, int]] = [("", root, False, 0)]
        # Number of blocks that were open at the last link without an end.
        self.link = 0
        self.run: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        """End the current run of text."""
        if self.run:
            text = " ".join("".join(self.run).split())
            if text:
                _, node, _, label = self.open[-1]
                self.page.add(node, _shape(text, self.linked), [], text, label)
            self.run, self.linked = [], 0

    def end(self, tags: frozenset[str], barriers: frozenset[str]) -> None:
        """Close the innermost open block of ``tags`` with all in it, unless one of ``barriers`` lies between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth][0]
            if tag in tags:
                self.flush()
                del self.open[depth:]
                if self.link > depth:
                    self.link = 0
                return
            if tag in barriers:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a" and "href" in attributes.lower():
                self.link = len(self.open)
            return
        if tag == "br":
            self.run.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        if tag in WHOLE:
            if "data-main" in attributes:
                self.open[0] = (*self.open[0][:3], 1)
                self.page.label[0] = 1
            return
        self.end(_P, _CELLS)
        if tag in ENDS:
            self.end(*ENDS[tag])
        _, node, hidden, label = self.open[-1]
        named = "div" if tag in SECTIONS and not self.sections else tag
        passed = ["tag " + named] if named in SPEAKING else []
        if attributes:
            given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
            label = 1 if "data-main" in given else 0 if "data-off" in given else label
            if self.words:
                names = " ".join(given.get(a, "") for a in ("class", "id", "role", "itemprop"))
                passed += sorted({"word " + w.lower() for w in WORD.findall(names)})
                if "hidden" in given or "display:none" in given.get("style", "").replace(" ", "").lower():
                    passed.append("not shown")
        own = ["own tag " + named, *("own " + f for f in passed if f[:4] != "tag ")]
        node = self.page.add(node, own, passed, None, label)
        self.open.append((tag, node, hidden or tag in HIDDEN, label))

    def stop(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        elif tag == "br":
            self.run.append(" ")
        elif tag not in INLINE and tag not in WHOLE:
            self.end(frozenset([tag]), _NONE if tag == "table" else _TABLE)

    def characters(self, data: str) -> None:
        if data and not self.open[-1][2]:
            if "&" in data:
                data = unescape(data)
            self.run.append(data)
            if self.link:
                self.linked += len(data)

    def feed(self, html: str) -> None:
        at = 0
        while match := MARKUP.search(html, at):
            self.characters(html[at : match.start()])
            at = match.end()
            tag = (match["tag"] or match["broken"] or "").lower()
            if match["slash"] or match["broken_slash"]:
                self.stop(tag)
            elif tag:
                self.start(tag, match["attributes"] or "")
                if tag in RAW:
                    close = RAW[tag].search(html, at)
                    at = close.start() if close else len(html)
        self.characters(html[at:])
        self.flush()


def _shape(text: str, linked: int) -> list[str]:
    """Features of a run of text: how long it is, how much of it is links, and whether it reads like sentences."""
    size = min(len(text).bit_length(), 10)
    links = 0 if not linked else 1 if 3 * linked < len(text) else 2
    ends = text[-1] in ".!?…:;\"'»”。"
    out = [f"size {size}", f"links {links}", f"ends {ends}", f"size {size} links {links} ends {ends}"]
    if "©" in text:
        out.append("copyright")
    return out


def _neighbours(page: Page) -> None:
    """Tell each run of text how long the runs beside it are."""
    runs = [i for i, t in enumerate(page.text) if t is not None]
    marks = ["edge", *(page.own[i][3] for i in runs), "edge"]
    for k, i in enumerate(runs):
        page.own[i] += ["before " + marks[k], "after " + marks[k + 2]]


def parse(html: str, words: bool = True, sections: bool = True) -> Page:
    builder = _Builder(words, sections)
    builder.feed(html)
    _neighbours(builder.page)
    return builder.page


class Forest:
    """The nodes of many pages by depth, for messages that pass all trees at once."""

    def __init__(self, pages: list[Page]):
        starts = np.cumsum([0, *(len(p.parent) for p in pages)])
        parent, depth = [], []
        for start, page in zip(starts, pages):
            own: list[int] = []
            for up in page.parent:
                own.append(own[up] + 1 if up >= 0 else 0)
            depth += own
            parent += [int(start) + up if up >= 0 else -1 for up in page.parent]
        self.parent = np.array(parent, "i8")
        level = np.array(depth, "i8")
        by_depth = np.argsort(level, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(level))[:-1]) if len(level) else []
        # Blocks and runs of text have their own agreement with the parent.
        self.kind = np.array([int(t is not None) for p in pages for t in p.text], "i8")

    def marginals(self, score: np.ndarray, agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every node, and the expected number of edges by kind, parent and child.

        ``score`` is each node's own evidence; ``agree[kind, parent, child]`` that of an edge.
        """
        below, up = score.copy(), np.zeros(len(score))
        for nodes in reversed(self.levels[1:]):
            x, e = below[nodes], agree[self.kind[nodes]]
            up[nodes] = np.logaddexp(e[:, 1, 0], e[:, 1, 1] + x) - np.logaddexp(e[:, 0, 0], e[:, 0, 1] + x)
            below += np.bincount(self.parent[nodes], up[nodes], len(below))
        odds = below.copy()
        edges = np.zeros((2, 2, 2))
        for nodes in self.levels[1:]:
            rest, e = odds[self.parent[nodes]] - up[nodes], agree[self.kind[nodes]]
            odds[nodes] += np.logaddexp(e[:, 0, 1], e[:, 1, 1] + rest) - np.logaddexp(e[:, 0, 0], e[:, 1, 0] + rest)
            pair = e + rest[:, None, None] * np.array([[0], [1]]) + below[nodes][:, None, None] * np.array([0, 1])
            pair = np.exp(pair - pair.max(axis=(1, 2), keepdims=True))
            np.add.at(edges, self.kind[nodes], pair / pair.sum(axis=(1, 2), keepdims=True))
        return odds, edges


@dataclass(frozen=True)
class Model:
    weight: dict[str, float]
    agree: np.ndarray

    def score(self, page: Page) -> list[float]:
        """Evidence of each node: its own features and those of all blocks around it."""
        get, around, out = self.weight.get, [], []
        for up, own, passed in zip(page.parent, page.own, page.passed):
            outer = around[up] if up >= 0 else 0.0
            around.append(outer + sum(get(f, 0.0) for f in passed))
            out.append(outer + sum(get(f, 0.0) for f in own))
        return out

    def main_texts(self, htmls: Iterable[str | None]) -> list[str]:
        """The main text of each page; NULL and pages without one give the empty string."""
        pages = [parse(h or "") for h in htmls]
        if not pages:
            return []
        odds, _ = Forest(pages).marginals(np.array([s for p in pages for s in self.score(p)]), self.agree)
        out, at = [], 0
        for page in pages:
            own = odds[at : at + len(page.parent)]
            out.append(" ".join(t for t, x in zip(page.text, own) if t is not None and x > 0))
            at += len(page.parent)
        return out


def fit(pages: list[Page], steps: int = 250, rate: float = 0.08, penalty: float = 0.3) -> Model:
    """Maximum-likelihood weights for labelled pages, by gradient steps with per-weight pace."""
    forest = Forest(pages)
    names: dict[str, int] = {}
    node, feature, at = [], [], 0
    for page in pages:
        around: list[list[int]] = []
        for i, (up, own, passed) in enumerate(zip(page.parent, page.own, page.passed)):
            outer = around[up] if up >= 0 else []
            ids = [names.setdefault(f, len(names)) for f in own] + outer
            around.append(outer + [names.setdefault(f, len(names)) for f in passed])
            node += [at + i] * len(ids)
            feature += ids
        at += len(page.parent)
    rows, columns = np.array(node), np.array(feature)
    label = np.array([x for p in pages for x in p.label])
    edges = forest.parent >= 0
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (forest.kind[edges], label[forest.parent[edges]], label[edges]), 1)

    size = len(names)
    w, mean, square = np.zeros(size + 8), np.zeros(size + 8), np.zeros(size + 8)
    for step in range(1, steps + 1):
        score = np.bincount(rows, w[columns], at)
        odds, expected = forest.marginals(score, w[size:].reshape(2, 2, 2))
        missed = label - 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        slope = np.concatenate([np.bincount(columns, missed[rows], size), (seen - expected).ravel()]) - penalty * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(dict(zip(names, w[:size].tolist())), w[size:].reshape(2, 2, 2))


def _filled(page: str, rng: random.Random) -> str:
    """Put made-up words into the places that a labelled page keeps for text."""

    def words(match: re.Match) -> str:
        prose, size, out, fresh = match[1] == "~", int(match[2]), "", True
        while len(out) < size - 1:
            word = "".join(rng.choices("aeiourstnlmd", k=rng.randint(2, 9)))
            out += word.capitalize() if fresh else word
            fresh = prose and rng.random() < 0.1
            out += ". " if fresh else ", " if prose and rng.random() < 0.08 else " "
        return out.rstrip(" .,") + "." * prose

    return re.sub(r"([~=])(\d+)(?=[ <.])", words, page)


def labelled_layouts(composed: int = 300, seed: int = 0) -> list[str]:
    """The labelled pages that come with the library: whole layouts, and pages ``composed`` at random of their parts."""
    text = Path(__file__).with_name("labelled_pages.html").read_text("utf-8").split("-->", 1)[1]
    layouts, mains, others = text.split("\n====\n")
    pages, rng = layouts.split("\n----\n"), random.Random(seed)
    main, other = mains.splitlines(), others.splitlines()

    def resized(part: str, low: float, high: float) -> str:
        return re.sub(r"~(\d+)", lambda m: f"~{int(int(m[1]) * rng.uniform(low, high)) + 15}", part)

    for _ in range(composed):
        middle = re.sub(r"^<\w+", r"\g<0> data-main", resized(rng.choice(main), 0.2, 1.5))
        if rng.random() < 0.5:  # the same text in an element of another name
            tag, name = rng.choice(["article", "article", "main", "div"]), rng.choice(MAIN_NAMES)
            last = middle.rindex("</")
            middle = f'<{tag} data-main class="{name}">{middle[middle.index(">") + 1 : last]}</{tag}>'
        if rng.random() < 0.2:  # something strange within the main text
            inside = re.sub(r"^<\w+", r"\g<0> data-off", rng.choice(other))
            middle = middle.replace("</p>", "</p>" + inside, 1)
        body = "".join(resized(p, 0.5, 1.5) for p in rng.choices(other, k=rng.randint(0, 4))) + middle
        after = "".join(resized(p, 0.5, 1.5) for p in rng.choices(other, k=rng.randint(0, 4)))
        wrapper = rng.choice(["", "page", "wrapper", "container", "main", "content"])
        pages.append(f'<div class="{wrapper}">{body}{after}</div>' if wrapper else body + after)
    return [_filled(page, rng) for page in pages]


def learn(labelled: Iterable[str] = ()) -> Model:
    """A model from the library's layouts and further ``labelled`` pages.

    Some views of a page leave out its class names, or the tags that name sections,
    so that the model can do with less. Whole pages are learnt in all views, and
    composed ones in one view each.
    """
    views = [(True, True), (False, True), (True, False), (False, False)]
    whole = [*labelled_layouts(0), *labelled]
    pages = [parse(page, *view) for page in whole for view in views]
    composed = labelled_layouts()[len(labelled_layouts(0)) :]
    return fit(pages + [parse(page, *views[(0, 0, 1, 2)[i % 4]]) for i, page in enumerate(composed)])


# Pages that pass their messages together.
PAGES = 200


def main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """Add ``text``, the main text of the column ``html``, and ``n_chars``, its code points; keeps ``page_id`` and ``url``.

    White space within a block becomes one space, and blocks are joined by one.
    NULL, empty and unmarked pages are handled like any other: text without tags
    is judged by its shape. Repeated rows give repeated results.
    """
    model = model or learn()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), PAGES):
                part = batch.iloc[i : i + PAGES]
                yield part[["page_id", "url"]].assign(text=model.main_texts(part["html"]))

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    texts = rows.mapInPandas(extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, as training text."""
    return main_text(read_table(spark, sf_dir, "pages"))
