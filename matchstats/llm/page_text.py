"""Extracting the main text of web pages with gradient-boosted trees over their elements.

Each block element of a page is scored from its features. Decoding then picks the elements
to keep so that no element is kept inside a dropped one: bottom-up, a subtree is worth its
element's score plus the worth of the subtrees below, and is dropped if that is negative.

The trees are fitted on labelled layouts that this module writes itself from a small
grammar of page parts, since raw pages carry no labels.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchstats.llm.page_nodes import Node, node_features, read_page

TRAINING_PAGES = 600
TREES = 40
DEPTH = 3
_RATE = 0.3
_CUTS = 24


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: per tree, a feature and cutoff for each inner node and a value for each leaf."""
    features: np.ndarray
    cutoffs: np.ndarray
    values: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that an element holds main text."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cutoff, value in zip(self.features, self.cutoffs, self.values):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[every, feature[at]] > cutoff[at])
            total += value[at - len(feature)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES) -> BoostedTrees:
    """Fit log-odds by boosting: every tree follows the gradient that the ones before it left."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, _CUTS + 2)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], axis=1)
    score, found = np.zeros(len(rows)), []
    inner = 2 ** DEPTH - 1
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, cutoff, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            best = 1e-6
            for f in range(rows.shape[1] if len(own) else 0):
                g = np.cumsum(np.bincount(binned[own, f], slope[own], len(cuts[f]) + 1))
                h = np.cumsum(np.bincount(binned[own, f], weight[own], len(cuts[f]) + 1))
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if len(cuts[f]) and gain[:-1].max() > best:
                    best = gain[:-1].max()
                    feature[node], cutoff[node] = f, cuts[f][int(np.argmax(gain[:-1]))]
            at[own] = 2 * node + 1 + (rows[own, feature[node]] > cutoff[node])
        leaf = at - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1) * _RATE
        score += value[leaf]
        found.append((feature, cutoff, value))
    return BoostedTrees(*[np.stack(part) for part in zip(*found)])


def train_page_model(pages: int = TRAINING_PAGES, seed: int = 7) -> BoostedTrees:
    """Fit the trees on ``pages`` written layouts whose main text is marked by a sign in front of it."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        nodes = read_page(_layout(rng))
        holds = np.array([any(text.startswith(_MARK) for _, text in node.pieces) for node in nodes])
        for i in range(len(nodes) - 1, 0, -1):
            holds[nodes[i].parent] |= holds[i]
        for node in nodes:
            node.chars -= sum(text.startswith(_MARK) for _, text in node.pieces)
        rows.append(node_features(nodes))
        labels.append(holds)
    return fit_trees(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url and ``text``, the page's main text.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line breaks in page order. A null or empty page, and one without
    main text, gives an empty text. Other columns are ignored.
    """
    schema = T.StructType([T.StructField(id_col, pages.schema[id_col].dataType), T.StructField(url_col, T.StringType()),
                           T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 64):
                trees = [read_page(html.as_py() or "") for html in batch.column(2)[at:at + 64]]
                scores = model.score(np.concatenate([node_features(nodes) for nodes in trees]))
                for nodes, own in zip(trees, np.split(scores, np.cumsum([len(t) for t in trees])[:-1])):
                    texts.append("\n".join(text for _, text in sorted(_kept_pieces(nodes, own))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=schema.names)

    return pages.select(id_col, F.col(url_col).cast("string"), F.col(html_col).cast("string")).mapInArrow(extract, schema)


def _kept_pieces(nodes: list[Node], scores: np.ndarray) -> list[tuple[int, str]]:
    worth = scores.copy()
    for i in range(len(nodes) - 1, 0, -1):
        worth[nodes[i].parent] += max(0.0, worth[i])
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = worth[i] > 0 and (i == 0 or kept[node.parent])
    return [piece for node, keep in zip(nodes, kept) if keep for piece in node.pieces]


_MARK = "†"


def _layout(rng: random.Random) -> str:
    """A made-up page: main text among menus, adverts, notices, forms, comments and so on."""
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("aeiounrstl") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice(".,!?  ")

    def attribute(*names: str) -> str:
        name = rng.choice(names)
        form = rng.choice(("{0}", "{0}", "site-{0}", "{0}-box", "{0} wide", "b12 {0}"))
        return f' {rng.choice(("class", "class", "id"))}="{form.format(name)}"'

    def links(low: int, high: int) -> str:
        items = [f'<li><a href="/{k}">{words(1, 4)}</a></li>' for k in range(rng.randint(low, high))]
        return "<ul>" + "".join(items) + "</ul>"

    def paragraph() -> str:
        text = _MARK + words(1, rng.choice((3, 15, 60, 250)))
        return rng.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<blockquote>{}</blockquote>", "<div>{}</div>",
                           "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<p>{} <a href='/x'>see</a></p>")).format(text)

    def other() -> str:
        kind = rng.randrange(12)
        short = f"<p>{words(2, rng.choice((8, 40)))}</p>"
        plain = words(2, 14)
        box = rng.choice(("div", "div", "section", "aside"))
        return (f"<nav>{links(2, 9)}</nav>", f"<div{rng.choice((attribute('menu', 'navbar', 'navigation', 'breadcrumb'), attribute('top', 'bar', 'left'), ''))}>{links(2, 9)}</div>",
                f"<header>{rng.choice((plain, short, links(1, 5)))}</header>", f"<footer>{rng.choice((plain, short, links(1, 6)))}</footer>",
                f"<aside>{rng.choice((short, links(2, 8), plain))}</aside>",
                f"<{box}{attribute('ad', 'advert', 'sponsored', 'promo', 'banner', 'ads')}>{rng.choice((plain, short))}</{box}>",
                f"<{box}{attribute('cookie', 'notice', 'consent', 'popup', 'modal')}>{rng.choice((plain, short))}</{box}>",
                f"<form{rng.choice(('', attribute('search', 'newsletter', 'login')))}>{plain}<input><p>{words(1, 5)}</p></form>",
                f"<{box}{attribute('comments', 'replies', 'discussion', 'responses')}><h3>{words(1, 2)}</h3>"
                + "".join(f"<div{attribute('comment', 'reply')}><p>{words(3, 60)}</p></div>" for _ in range(rng.randint(1, 6))) + f"</{box}>",
                f"<{box}{attribute('sidebar', 'widget', 'related', 'recommended')}>{rng.choice((short, links(2, 7)))}</{box}>",
                f"<div{attribute('share', 'social', 'subscribe', 'newsletter')}>{rng.choice((plain, links(2, 5)))}</div>",
                f"<div{attribute('footer', 'header', 'masthead', 'topbar')}>{rng.choice((plain, short, links(1, 5)))}</div>")[kind]

    body = [f"<h1>{_MARK}{words(2, 12)}</h1>"] * rng.randint(0, 1) + [paragraph() for _ in range(rng.choice((1, 2, 4, 8, 20)))]
    for _ in range(rng.choice((0, 0, 1, 2))):
        body.insert(rng.randint(0, len(body)), other())
    tag = rng.choice(("article", "article", "main", "div", "section", "div"))
    name = attribute("content", "post", "entry", "article", "story", "main", "text") if tag == "div" or rng.random() < 0.4 else ""
    main = f"<{tag}{name}>{''.join(body)}</{tag}>"
    for _ in range(rng.choice((0, 0, 1, 2))):
        main = f"<{rng.choice(('div', 'main', 'div'))}{rng.choice(('', attribute('page', 'wrapper', 'container', 'content')))}>" + "".join(
            other() for _ in range(rng.randint(0, 1))) + main + "</div></main>"
    return "<html><body>" + "".join(other() for _ in range(rng.randint(0, 4))) + main + "".join(
        other() for _ in range(rng.randint(0, 4))) + "</body></html>"
