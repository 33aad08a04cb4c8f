"""Main text of web pages by belief propagation on the element tree.

Every element of a page is either main text or not.  Its tag, names, text
length and share of links speak for one or the other, and potentials between
parent and child make neighbours in the tree agree.  Messages go up the tree
and down again (sum-product), which gives every element's exact probability
of being main text.  The potentials are trained on labelled pages by gradient
steps on their likelihood.  All pages of a batch are one forest, worked
through level by level in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import read_table
from slotwise.llm.page_samples import sample_pages

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head script style template noscript title textarea select button svg iframe object".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_CELLS = frozenset({"td", "th"})
# An opening tag ends an open element of these kinds, unless one of the second set lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": (_CELLS, {"table", "tr"}), "th": (_CELLS, {"table", "tr"}),
         "option": ({"option"}, {"select"})}
_SCOPE = frozenset({"td", "th", "table", "button", "li", "div", "article", "section", "blockquote", "body"})
_NAME = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """Elements of a page in page order, with their parents, features and text pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.labels = [-1], ["html"], [()], [0]
        self.pieces: list[tuple[int, int, str]] = []  # (element, block, text)
        self._open, self._block, self._hidden = [0], 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            return self.handle_data(" ")
        if tag == "html":  # the root is always there
            self.labels[0] = int(dict(attrs).get("data-main") == "1")
            return None
        if tag not in _INLINE:
            self._block += 1
            self._end({"p"}, _SCOPE)
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        attrs = dict(attrs)
        named = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
        parent = self._open[-1]
        main = attrs.get("data-main")
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(tuple(_NAME.findall(named)))
        self.labels.append(self.labels[parent] if main is None else int(main == "1"))
        if tag not in _VOID:
            self._open.append(len(self.tags) - 1)
            self._hidden += tag in _HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._block += 1
        self._end({tag}, frozenset() if tag not in _INLINE else _SCOPE)

    def handle_data(self, data):
        if not self._hidden:
            self.pieces.append((self._open[-1], self._block, data))

    def _end(self, kinds, barriers):
        """Close the innermost open element of these kinds and what is open inside it."""
        for at in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[at]]
            if tag in kinds:
                for closed in self._open[at:]:
                    self._hidden -= self.tags[closed] in _HIDDEN
                del self._open[at:]
                return
            if tag in barriers:
                return

    def features(self) -> list[list[str]]:
        """Features of each element: tag, names, and size and share of links of its whole text."""
        size, linked = [0] * len(self.tags), [0] * len(self.tags)
        for element, _, text in self.pieces:
            size[element] += len(text)
        for at in range(len(self.tags) - 1, -1, -1):
            if self.tags[at] == "a":
                linked[at] = size[at]
            if at:
                size[self.parents[at]] += size[at]
                linked[self.parents[at]] += linked[at]
        return [["bias", f"tag {tag}", *(f"name {n}" for n in names), f"size {min(len(str(s)), 4)}",
                 f"links {int(3.99 * k / s) if s else 'none'}"]
                for tag, names, s, k in zip(self.tags, self.names, size, linked)]

    def text(self, main: np.ndarray) -> str:
        """Text of the main elements; white space in a block is one space, blocks are lines."""
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.pieces:
            if main[element]:
                blocks.setdefault(block, []).append(text)
        return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


class Forest:
    """The elements of many pages, ordered for message passing."""

    def __init__(self, trees: list[PageTree]):
        starts = np.cumsum([0, *(len(t.parents) for t in trees)])
        self.starts = starts
        self.parent = np.concatenate([np.where((p := np.array(t.parents)) < 0, -1, p + s)
                                      for t, s in zip(trees, starts)]) if trees else np.zeros(0, int)
        self.inline = np.array([t in _INLINE for tree in trees for t in tree.tags], int)
        level = np.zeros(len(self.parent), int)
        for at, parent in enumerate(self.parent.tolist()):
            if parent >= 0:
                level[at] = level[parent] + 1
        order = np.argsort(level, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(level))[:-1]) if len(level) else []

    def marginals(self, own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each element's state and of each (parent state, state).

        ``own`` has a log potential per element and state, ``pair`` one per
        kind of element (block, inline), parent state and state.
        """
        up, links = own.copy(), pair[self.inline]
        message = np.zeros_like(own)
        for level in self.levels[:0:-1]:
            message[level] = np.logaddexp.reduce(links[level] + up[level][:, None, :], axis=2)
            np.add.at(up, self.parent[level], message[level])
        both = np.zeros((len(own), 2, 2))
        belief = up.copy()
        for level in self.levels[1:]:
            above = belief[self.parent[level]] - message[level]
            joint = above[:, :, None] + links[level] + up[level][:, None, :]
            joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            both[level] = np.exp(joint)
            belief[level] = np.logaddexp.reduce(joint, axis=1)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)), both


class MainTextModel:
    """Feature weights for the state "main text" and potentials between parent and child."""

    def __init__(self, weights: dict[str, float], pair: np.ndarray):
        self.weights, self.pair = weights, pair

    def extract(self, pages: Iterable[str | None]) -> list[str]:
        """Main text of each page; empty for null, empty and text-free pages."""
        trees = [PageTree(p or "") for p in pages]
        forest, weigh = Forest(trees), self.weights.get
        scores = [sum(weigh(f, 0.0) for f in features) for tree in trees for features in tree.features()]
        own = np.column_stack([np.zeros(len(scores)), scores])
        main = forest.marginals(own, self.pair)[0][:, 1] >= 0.5
        return [t.text(main[a:b]) for t, a, b in zip(trees, forest.starts, forest.starts[1:])]


def train_main_text(pages: Iterable[str], steps: int = 400, l2: float = 2e-4) -> MainTextModel:
    """Fit the potentials to pages whose elements are labelled by ``data-main`` attributes."""
    trees = [PageTree(p) for p in pages]
    forest, listed = Forest(trees), [f for t in trees for f in t.features()]
    names = sorted({f for fs in listed for f in fs})
    index = {f: at for at, f in enumerate(names)}
    node = np.repeat(np.arange(len(listed)), [len(f) for f in listed])
    feature = np.array([index[f] for fs in listed for f in fs])
    state = np.array([x for t in trees for x in t.labels])
    child = np.flatnonzero(forest.parent >= 0)
    kind = forest.inline[child]
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (kind, state[forest.parent[child]], state[child]), 1)
    values, squares = np.zeros(len(names) + 8), np.full(len(names) + 8, 1e-8)
    for _ in range(steps):
        scores = np.bincount(node, values[feature], len(listed))
        alone, both = forest.marginals(np.column_stack([np.zeros(len(scores)), scores]), values[-8:].reshape(2, 2, 2))
        expected = np.zeros((2, 2, 2))
        np.add.at(expected, kind, both[child])
        gradient = np.append(np.bincount(feature, (state - alone[:, 1])[node], len(names)), seen - expected)
        gradient = gradient / len(trees) - l2 * values
        squares += gradient ** 2
        values = values + 0.5 * gradient / np.sqrt(squares)
    return MainTextModel(dict(zip(names, values.tolist())), values[-8:].reshape(2, 2, 2))


@cache
def default_model() -> MainTextModel:
    return train_main_text(sample_pages())


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None, html_col: str = "html",
                      out: str = "text") -> DataFrame:
    """All columns and the page's main text; null and empty pages have empty text."""
    model = model or default_model()

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text for at in range(0, len(batch), 500)
                             for text in model.extract(batch[at:at + 500])], dtype=object)

    return pages.withColumn(out, F.pandas_udf(run, "string")(F.col(html_col)))


def extract_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
