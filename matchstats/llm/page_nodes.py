"""Reading an HTML page as a tree of block elements with features for each."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

# Elements that start a new block of text; all others are part of the block around them.
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("script style head title template noscript iframe object svg canvas select option textarea button datalist".split())
# Elements that can stand in a page's head; any other start tag, or text, ends a head that is still open.
HEAD = frozenset("head html base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of the same group (HTML allows leaving out the end tag).
_IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
TAGS = ("article", "main", "section", "div", "p", "heading", "list", "nav", "header", "footer", "aside", "form", "table", "quote")
_GROUP = {**{t: t for t in TAGS}, **{f"h{i}": "heading" for i in range(1, 7)}, "ul": "list", "ol": "list", "li": "list", "menu": "nav",
          "td": "table", "tr": "table", "blockquote": "quote", "pre": "quote", "fieldset": "form", "dialog": "aside"}
# Attribute tokens that name main text, and those that name other parts of a page.
CONTENT_TOKENS = frozenset("article articlebody body content entry main post prose story text".split())
OTHER_TOKENS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus
footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted reactions recommended
related replies reply responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split())
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """A block element: its pieces of own text are kept with their place in the page."""
    __slots__ = ("parent", "tag", "tokens", "depth", "index", "pieces", "chars", "links", "children", "words")

    def __init__(self, parent: int, tag: str, tokens: list[str], depth: int, index: int) -> None:
        self.parent, self.tag, self.tokens, self.depth, self.index = parent, tag, tokens, depth, index
        self.pieces: list[tuple[int, str]] = []
        self.chars = self.links = self.children = self.words = 0


class PageReader(HTMLParser):
    """Builds the block tree; parents always come before their children in ``nodes``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "html", [], 0, 0)]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden: list[str] = []
        self.links = 0
        self.text: list[str] = []
        self.order = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == ["head"] and tag not in HEAD:
            self.hidden.clear()
        if self.hidden:
            if tag in HIDDEN and tag not in VOID:
                self.hidden.append(tag)
            return
        if tag in ("body", "html"):
            return
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag in ("br", "img"):
            self.text.append(" ")
        elif tag in BLOCKS:
            self.flush()
            if any(t == "p" for t, _ in self.open[-1:]):
                self.open.pop()
            elif tag in _IMPLIED and self.open[-1][0] in _IMPLIED[tag]:
                self.open.pop()
            if tag in VOID:
                return
            parent = self.open[-1][1]
            above = self.nodes[parent]
            values = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label", "itemprop"))
            tokens = [t.lower() for t in _TOKEN.findall(values)]
            self.nodes.append(Node(parent, _GROUP.get(tag, "div"), tokens, above.depth + 1, above.children))
            above.children += 1
            self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS and any(t == tag for t, _ in self.open[1:]):
            self.flush()
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.nodes[self.open[-1][1]].links += len(data)

    def flush(self) -> None:
        """End the current piece of text and give it to the innermost open block."""
        piece = " ".join("".join(self.text).split())
        self.text.clear()
        if piece:
            node = self.nodes[self.open[-1][1]]
            node.pieces.append((self.order, piece))
            node.chars += len(piece)
            node.words += piece.count(" ") + 1
            self.order += 1
            self.links = 0


def read_page(html: str) -> list[Node]:
    """The page's block elements; broken markup gives the blocks that can be told apart."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node: subtree density, attribute tokens, depth, siblings and ancestors."""
    n = len(nodes)
    parent = np.array([max(0, x.parent) for x in nodes])
    chars, links, words, pieces = (np.array(v, float) for v in zip(*[(x.chars, x.links, x.words, len(x.pieces)) for x in nodes]))
    blocks = np.ones(n)
    for i in range(n - 1, 0, -1):
        p = parent[i]
        chars[p] += chars[i]
        links[p] += links[i]
        words[p] += words[i]
        pieces[p] += pieces[i]
        blocks[p] += blocks[i]
    good = np.array([sum(t in CONTENT_TOKENS for t in x.tokens) for x in nodes], float)
    other = np.array([sum(t in OTHER_TOKENS for t in x.tokens) for x in nodes], float)
    tag = np.array([[x.tag == t for t in TAGS] for x in nodes], float)
    above = np.concatenate((tag, good[:, None], other[:, None]), axis=1)
    for i in range(1, n):
        above[i] = np.maximum(above[i], above[parent[i]])
    siblings = np.array([nodes[p].children for p in parent], float)
    columns = [np.log1p(chars), np.log1p(words), links / np.maximum(chars, 1), chars / blocks, chars / np.maximum(pieces, 1),
               np.array([x.depth for x in nodes], float), siblings, np.array([x.index for x in nodes]) / np.maximum(siblings, 1),
               chars / np.maximum(chars[parent], 1), np.array([x.children for x in nodes], float), good, other]
    return np.concatenate((np.stack(columns, axis=1), tag, above), axis=1)
