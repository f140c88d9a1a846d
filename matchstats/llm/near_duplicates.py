"""Linking near-copies by the exact Jaccard similarity of their word n-grams.

1. Documents with the same set of shingles are one text; its smallest id stands for it.
2. A shingle that only one text has cannot be shared. A text with too many of those has no
   partner and leaves. The others are put into families that share a shingle among their
   rarest ones; by the prefix filter, two texts that link are always in one family.
3. Each family is joined with itself through signature trees. A node holds the OR of its
   texts' token bitmaps and their size range. Two nodes are compared only if that leaves
   room for enough overlap and their texts aren't all linked already; at the leaves the
   exact similarity decides.

Large families are cut into parts, and every two parts are joined in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.llm import blocks as B
from matchstats.operators.components import connected_components
from matchstats.llm.substring_dedup import words_of
from matchstats.session import stable

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Shingles of a family that one task holds.
PART_SHINGLES = 1 << 21
_SALTS = 16
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                         percent: int = SIMILARITY_PERCENT, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Two documents link when their shingle sets' intersection is at least ``percent`` of
    their union. ``component_id`` is the smallest id reachable by links. Words are runs of
    characters other than ASCII white space with A-Z lower-cased. A text with fewer than
    ``words`` words has its whole sequence as one shingle; one without words has none and
    links with nothing. Ids are integers; rows that repeat an id count as linked. A row
    with a null id takes no part and gets a null ``component_id``.
    """

    def sets_of(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct shingles, their document, where each document's start, and a hash of each set."""
        found = words_of(B.Block(block.rows, block.ids, block.ends, block.data.translate(_LOWER)))
        hashes, doc = _shingles(found.hashes, found.doc, words)
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))) if len(doc) else np.zeros(0, bool)
        hashes, doc = hashes[new], doc[new]
        bounds = np.searchsorted(doc, np.arange(len(block.rows) + 1))
        sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64)))
                for h in (B.join_hashes(hashes, np.uint64(1)), B.join_hashes(hashes, np.uint64(2)))]
        return hashes, doc, bounds, *[s[bounds[1:]] - s[bounds[:-1]] for s in sums]

    def ask_copies(block: B.Block) -> B.Questions:
        _, _, _, low, high = sets_of(block)
        return B.Questions(low, (high >> np.uint64(32)).astype(np.uint32), block.ids)

    def first_copies(block: B.Block, copies: list) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Shingles and bounds for the first document of each distinct set; size and hash of every set."""
        hashes, doc, bounds, low, high = sets_of(block)
        questions = B.Questions(low, (high >> np.uint64(32)).astype(np.uint32), block.ids)
        asked, where = B.distinct(questions)
        first = (B.read_reply(questions, copies) == 0) & (block.ids == asked.owners[where]) & (block.ids != B.NO_ID)
        keep = first[doc]
        about = np.diff(bounds), low.view(np.int64), high.view(np.int64)
        return hashes[keep], np.searchsorted(doc[keep], np.arange(len(block.rows) + 1)), about

    def ask_shared(block: B.Block, copies: list) -> B.Questions:
        hashes = first_copies(block, copies)[0]
        distinct, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return B.Questions(hashes, np.zeros(len(hashes), np.uint32), counts[where])

    def describe(block: B.Block, replies: list) -> Iterator[dict]:
        """Size and hash of every document's set, with the shared shingles of those that may have a partner."""
        hashes, bounds, about = first_copies(block, replies[0])
        distinct, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        rarity = B.read_reply(B.Questions(hashes, np.zeros(len(hashes), np.uint32), counts[where]), replies[1])
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            n = int(b - a)
            row = {"id": block.rows[i], **{name: int(values[i]) for name, values in zip("nab", about)}}
            shared = np.flatnonzero(rarity[a:b]) + a
            # A partner contains at least this many of the text's shingles.
            needed = -(-percent * n // 100)
            if n and len(shared) >= needed:
                order = np.lexsort((hashes[shared], rarity[shared]))
                rare = hashes[shared][order][:len(shared) - needed + 1]
                row |= {"rare": rare.view(np.int64).tolist(), "shared": hashes[shared].tobytes()}
            yield row

    def join_parts(table: pa.Table) -> pa.Table:
        ids = np.array(table.column("id").to_pylist(), np.int64)
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shared").to_pylist()]
        links = _tree_join(ids, np.array(table.column("n").to_pylist(), np.int64), sets, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    with B.stored_blocks(docs, id_col, text_col) as blocks:
        copies = B.ask(blocks, ask_copies, B.earlier_elsewhere)
        shared = B.ask(blocks, ask_shared, _rarity, copies)
        schema = "id bigint, n bigint, a bigint, b bigint, rare array<bigint>, shared binary"
        rows = stable(B.on_blocks(blocks, describe, schema, copies, shared))
    described = rows.select("id", "n", "a", "b")
    texts = rows.where("rare IS NOT NULL").select("id", "n", "rare", "shared")

    probes = texts.select("id", F.explode("rare").alias("token"))
    hubs = probes.groupBy("token").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last")
    families = connected_components(probes.join(hubs, "token").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    members = stable(texts.drop("rare").join(families.withColumnRenamed("component", "family"), "id"))
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / F.lit(part_shingles)).cast("int").alias("parts"))
    cut = members.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    pairs = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "family", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "id", "n", "shared")
    links = pairs.groupBy("family", "p", "q").applyInArrow(join_parts, "a bigint, b bigint")
    component = connected_components(links)

    known = described.where("n > 0 AND id IS NOT NULL")
    first = known.groupBy("n", "a", "b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("texts"))
    named = first.join(component.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "a", "b", F.coalesce("component", "first").alias("component"), "first", "texts")
    # Every set is joined under a few salts, so that one with very many copies is no single key.
    keys = ["n", "a", "b"]
    spread = named.where("texts > 1 OR component <> first").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = described.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int"))
    joined = salted.join(spread.select(*keys, "salt", "component"), [*keys, "salt"], "left")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                         F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _shingles(hashes: np.ndarray, doc: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``words`` words, and of the whole text where it is shorter."""
    count = len(doc) - words + 1
    starts = np.flatnonzero(doc[:count] == doc[words - 1:]) if count > 0 else np.zeros(0, np.int64)
    found = [B.window_hashes(hashes, words)[starts]] if len(starts) else []
    docs = [doc[starts]]
    sizes = np.bincount(doc) if len(doc) else np.zeros(0, np.int64)
    begin = np.cumsum(sizes) - sizes
    for size in range(1, words):
        short = np.flatnonzero(sizes == size)
        if len(short):
            whole = hashes[begin[short]]
            for k in range(1, size):
                whole = B.join_hashes(whole, hashes[begin[short] + k])
            found.append(B.join_hashes(whole, np.uint64(size)))
            docs.append(short)
    return (np.concatenate(found) if found else hashes[:0]), np.concatenate(docs).astype(np.int64)


def _rarity(asked: B.Questions) -> np.ndarray:
    """0 for a shingle of a single text, else one more than the log of how many texts have it."""
    order = np.argsort(asked.keys)
    keys = asked.keys[order]
    # Most shingles are in a single text; only the others are counted.
    several, same = (asked.owners > 1)[order], keys[1:] == keys[:-1]
    several[1:] |= same
    several[:-1] |= same
    order, keys = order[several], keys[several]
    reply = np.zeros(len(asked.keys), np.uint8)
    if len(keys):
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        texts = np.add.reduceat(asked.owners[order], first)
        reply[order] = np.repeat(np.log2(texts).astype(np.uint8) + (texts > 1), np.diff(np.append(first, len(keys))))
    return reply


class _Groups:
    """Union-find over positions."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        self.parent[self.find(y)] = self.find(x)


def _tree_join(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray],
               percent: int) -> list[tuple[int, int]]:
    """Links that connect every two texts whose similarity is high enough (a spanning forest)."""
    groups, links = _Groups(len(ids)), []

    def compare(x: int, y: int) -> None:
        if groups.find(x) == groups.find(y) or 100 * min(sizes[x], sizes[y]) < percent * max(sizes[x], sizes[y]):
            return
        both = np.concatenate((sets[x], sets[y]))
        both.sort(kind="stable")
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * common >= percent * (sizes[x] + sizes[y] - common):
            groups.join(x, y)
            links.append((int(ids[x]), int(ids[y])))

    # The smallest id is often the original of the others; linking with it first saves most comparisons.
    start = int(np.argmin(ids))
    for other in range(len(ids)):
        compare(start, other)
    labels = np.array([groups.find(i) for i in range(len(ids))])
    order = np.lexsort((sizes, labels))
    words = 1 << max(0, int(np.ceil(np.log2(max(len(s) for s in sets) * 2 / 64))))
    maps = np.zeros((len(ids), words), np.uint64)
    for i, member in enumerate(order):
        bits = sets[member] % np.uint64(words * 64)
        np.bitwise_or.at(maps[i], (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    spare = np.array([len(sets[m]) for m in order]) - np.bitwise_count(maps).sum(1, dtype=np.int64)

    nodes: dict[tuple[int, int], tuple] = {}

    def node(a: int, b: int) -> tuple:
        """OR of the bitmaps, smallest and largest size, most colliding tokens, and the common label or -1."""
        if (a, b) not in nodes:
            if b - a == 1:
                m = order[a]
                nodes[a, b] = (maps[a], sizes[m], sizes[m], spare[a], labels[m])
            else:
                left, right = node(a, (a + b) // 2), node((a + b) // 2, b)
                nodes[a, b] = (left[0] | right[0], min(left[1], right[1]), max(left[2], right[2]),
                               max(left[3], right[3]), left[4] if left[4] == right[4] else -1)
        return nodes[a, b]

    stack = [((0, len(ids)), (0, len(ids)))]
    while stack:
        one, two = stack.pop()
        x, y = node(*one), node(*two)
        if x[4] >= 0 and y[4] >= 0 and groups.find(x[4]) == groups.find(y[4]):
            continue
        if 100 * x[2] < percent * y[1] or 100 * y[2] < percent * x[1]:
            continue
        room = int(np.bitwise_count(x[0] & y[0]).sum()) + min(x[3], y[3])
        if (100 + percent) * room < percent * (x[1] + y[1]):
            continue
        halves = [[(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > 1 else [(a, b)] for a, b in (one, two)]
        if one == two:
            if one[1] - one[0] > 1:
                left, right = halves[0]
                stack += [(left, right), (left, left), (right, right)]
        elif one[1] - one[0] == 1 and two[1] - two[0] == 1:
            compare(order[one[0]], order[two[0]])
        else:
            stack += [(p, q) for p in halves[0] for q in halves[1]]
    return links
