"""Similarity join on word n-grams with signature trees.

Two documents are linked if their sets of 5-word shingles have a Jaccard
similarity of 0.75 or more. The join finds every such link:

1. Documents of equal sets become one, whatever their number.
2. Similar sets share a known number of their smallest hashes. Sets that share
   fewer with all others drop out; the rest fall into cells that no link leaves.
3. In a cell, a signature tree holds a bitmap of hashes per document and, per
   node, their union and range of sizes. Walking the tree against itself drops
   pairs of nodes whose bitmaps and sizes leave no room for a similar pair.
   Pairs of documents that survive are compared exactly.

Each set is linked to one other of its component only, so a group of near copies
costs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.common import stored
from dealflow.operators import linking
from dealflow.operators.graph import connected_components
from dealflow.sources.tables import read_table

WORDS = 5
# Similarity in hundredths.
SIMILAR = 75
# Share of a set, in hundredths, by which the compared hashes exceed the least number that finds a link.
MARGIN = 10
# Shingles that one task of the tree join holds per side.
BLOCK_SHINGLES = 2_000_000
FAN_OUT = 8
# Bits that the bitmaps of all documents of a block take together, about.
MAP_BITS = 1 << 29

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2 to the 64th."""
    with np.errstate(over="ignore"):
        up = np.full(n, _ODD)
        down = np.full(n, np.uint64(pow(int(_ODD), -1, 1 << 64)))
        up[0] = down[0] = 1
        return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The set of hashed shingles of each text, sorted.

    Words are what stands between ASCII white space, with A-Z in lower case. A
    text of fewer words than a shingle has its whole sequence as one shingle, and
    one without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        return [np.zeros(0, np.uint64) for _ in texts]
    up, down = _powers(len(data) + 1)
    blank = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[data] * up[:-1], dtype=np.uint64)])
    words = _mix((total[ends] - total[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    several = max(0, len(words) - WORDS + 1)
    windows = np.zeros(several, np.uint64)
    for k in range(WORDS):
        windows = windows * _ODD + words[k : k + several]
    windows, out = _mix(windows), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(windows[a : b - WORDS + 1]))
        else:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = _mix(np.array([short * _ODD + w]))[0]
            out.append(np.full(int(b > a), short, np.uint64))
    return out


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Values of the first column and shingle sets, for about 4 MB of text at a time."""
    with np.errstate(over="ignore"):
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                ids.append(doc)
                texts.append(text or b"")
                size += len(texts[-1])
                if size > 4 << 20:
                    yield ids, shingle_sets(texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield ids, shingle_sets(texts)


def _set_key(own: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    value = xxh3_64_intdigest(own.tobytes())
    return value - (1 << 64) if value >> 63 else value


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key``, which is equal for equal sets and NULL for an empty one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _each(batches):
            keys = [_set_key(s) if len(s) else None for s in sets]
            columns = [pa.array(c, pa.int64()) for c in (ids, [len(s) for s in sets], keys)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id bigint, n_shingles bigint, set_key bigint")


def smallest_hashes(docs: DataFrame) -> DataFrame:
    """``set_key`` and ``hash`` for the smallest hashes of each set.

    If two sets have at least c hashes in common, the l smallest of these lie
    among the n - c + l smallest of each set of n. Here c is the least number for
    a similar set and l a tenth of n, plus one.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task add nothing
        for _, sets in _each(batches):
            keys, counts, parts = [], [], [np.zeros(0, np.uint64)]
            for own in sets:
                if len(own) and (key := _set_key(own)) not in seen:
                    seen.add(key)
                    n = len(own)
                    parts.append(own[: n - -(-SIMILAR * n // 100) + 1 + MARGIN * n // 100])
                    keys.append(key)
                    counts.append(len(parts[-1]))
            columns = [pa.array(np.repeat(np.array(keys, np.int64), counts)), pa.array(np.concatenate(parts).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["set_key", "hash"])

    return docs.select("doc_id", "text").mapInArrow(take, "set_key bigint, hash bigint")


def cells(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``set_key`` and ``cell`` of the sets that may have a similar one; no link leaves its cell.

    The hashes are shuffled once to find those in several sets. These are gathered
    in an array per set, no longer than the set, where all further choices fall.
    """
    per_hash, shared_by = Window.partitionBy("hash"), F.count("*").over(Window.partitionBy("hash"))
    dealt = smallest_hashes(docs).repartition("hash").distinct()
    common = dealt.withColumn("sets", shared_by).filter("sets > 1")
    shared = common.groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("sets", "hash"))).alias("shared"))
    # Least number of common hashes of a similar pair, from the size of either set.
    least = (1 + F.floor(F.lit(SIMILAR * MARGIN / 10_000) * F.col("n_shingles"))).cast("int")
    # Of c hashes that a set shares, the c - least + 1 rarest include one that is also among those of any similar set.
    rarest = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - least + 1, F.lit(0)))
    rare = shared.join(classes, "set_key").select("set_key", F.explode(rarest["hash"]).alias("hash"))
    # Each hash links its sets to the smallest of them. The partners of a set are linked among themselves instead, which
    # many sets do alike, so that few different links remain of a large group.
    first = F.min("set_key").over(per_hash).alias("first")
    partners = rare.select("set_key", first).groupBy("set_key").agg(F.collect_set("first").alias("firsts"))
    ends = F.explode(F.array_union("firsts", F.array("set_key")))
    edges = partners.select(ends.alias("a"), F.array_min("firsts").alias("b")).filter("a != b").distinct()
    return connected_components(edges).select(F.col("node").alias("set_key"), F.col("cluster").alias("cell"))


class _Links:
    """Components over the rows of a block; the root of each is its first row."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def link(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        self.up[max(a, b)] = min(a, b)


def _similar(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int):
    return 100 * common >= SIMILAR * (a + b - common)


def _link_to_leaders(sets: list[np.ndarray], sizes: np.ndarray, links: _Links) -> None:
    """Link the rows to a leader as long as each leader gathers a good part of the rest."""
    rest = np.arange(len(sets))
    while len(rest) > 4 * FAN_OUT:
        leader, others = rest[0], rest[1:]
        hit = np.isin(np.concatenate([sets[i] for i in others]), sets[leader])
        common = np.add.reduceat(hit, np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)
        near = _similar(common, sizes[others], sizes[leader])
        for i in others[near]:
            links.link(int(leader), int(i))
        if near.sum() * 20 < len(others):
            return
        rest = others[~near]


def _tree(sets: list[np.ndarray], sizes: np.ndarray, group: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Levels of the signature tree from the documents up; a node covers ``FAN_OUT`` nodes below it.

    ``extra`` is how many hashes of a document may share a bit with another one,
    at most; ``group`` is the component of all documents below, or -1 for several.
    """
    # One long document must not widen the bitmaps of thousands of short ones; its ``extra`` makes up for that.
    bits = 1 << max(10, min(int(4 * sizes.max()).bit_length(), (MAP_BITS // len(sets)).bit_length() - 1))
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for i, own in enumerate(sets):
        row = np.zeros(bits, bool)
        row[(own & np.uint64(bits - 1)).astype(np.int64)] = True
        maps[i] = np.packbits(row, bitorder="little").view("<u8")
    extra = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [{"maps": maps, "low": sizes, "high": sizes, "extra": extra, "group": group}]
    while len(levels[-1]["low"]) > 4 * FAN_OUT:
        below = levels[-1]
        at = np.arange(0, len(below["low"]), FAN_OUT)
        low, high = np.minimum.reduceat(below["group"], at), np.maximum.reduceat(below["group"], at)
        levels.append(
            {
                "maps": np.bitwise_or.reduceat(below["maps"], at, axis=0),
                "low": np.minimum.reduceat(below["low"], at),
                "high": np.maximum.reduceat(below["high"], at),
                "extra": np.maximum.reduceat(below["extra"], at),
                "group": np.where(low == high, low, -1),
            }
        )
    return levels


def _open_pairs(level: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of nodes may hold a similar pair of documents that are not yet in one component."""
    low, high = level["low"], level["high"]
    fits = (100 * high[a] >= SIMILAR * low[b]) & (100 * high[b] >= SIMILAR * low[a])
    fits &= (level["group"][a] < 0) | (level["group"][a] != level["group"][b])
    at = np.flatnonzero(fits)
    step = max(1, (1 << 21) // level["maps"].shape[1])
    for k in range(0, len(at), step):
        i, j = a[at[k : k + step]], b[at[k : k + step]]
        most = np.bitwise_count(level["maps"][i] & level["maps"][j]).sum(axis=1, dtype=np.int64)
        most += np.minimum(level["extra"][i], level["extra"][j])
        fits[at[k : k + step]] = (100 + SIMILAR) * most >= SIMILAR * (low[i] + low[j])
    return fits


def link_block(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """For each set of a block, but the first of its component: its position and that of the first."""
    sizes, links = np.array([len(s) for s in sets], np.int64), _Links(len(sets))
    _link_to_leaders(sets, sizes, links)
    # Near copies mostly share their smallest hash; together in a node they keep its bitmap sparse.
    order = np.lexsort(([int(s[0]) for s in sets], np.log2(sizes).round(1)))
    group = np.array([links.root(int(i)) for i in order])
    levels = _tree([sets[i] for i in order], sizes[order], group)
    a, b = np.triu_indices(len(levels[-1]["low"]))
    for depth in reversed(range(len(levels))):
        keep = _open_pairs(levels[depth], a, b)
        a, b = a[keep], b[keep]
        if depth:
            n, child = len(levels[depth - 1]["low"]), np.arange(FAN_OUT)
            low = np.repeat(a[:, None] * FAN_OUT + child, FAN_OUT, axis=1).ravel()
            high = np.tile(b[:, None] * FAN_OUT + child, (1, FAN_OUT)).ravel()
            inside = (low < n) & (high < n) & (low <= high)
            a, b = low[inside], high[inside]
    for i, j in zip(order[a].tolist(), order[b].tolist()):
        if links.root(i) != links.root(j):
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if _similar(common, len(sets[i]), len(sets[j])):
                links.link(i, j)
    return [(i, first) for i in range(len(sets)) if (first := links.root(i)) != i]


def sieve(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``, and a few others; the rest is never shuffled."""
    return linking.sieve(docs, "doc_id", wanted, "doc_id")


def links_in_cells(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Links from documents of ``placed`` (``doc_id``, ``cell``, ``n_shingles``) to the smallest id of their component.

    A large cell is dealt into blocks; every two blocks meet in a task of their own.
    """
    loads = placed.groupBy("cell").agg((F.floor(F.sum("n_shingles") / BLOCK_SHINGLES) + 1).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    spots = placed.join(loads, "cell").select("doc_id", F.struct("doc_id", "cell", own.alias("own"), "blocks").alias("spot"))
    spot = pa.struct([("doc_id", pa.int64()), ("cell", pa.int64()), ("own", pa.int32()), ("blocks", pa.int32())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, sets in _each(batches):
            columns = [pa.array(at, spot), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["spot", "shingles"])

    texts = sieve(docs.select("doc_id", "text"), placed).join(spots, "doc_id").select("spot", "text")
    sets = texts.mapInArrow(read, "spot struct<doc_id: bigint, cell: bigint, own: int, blocks: int>, shingles binary")
    dealt = sets.select("spot.*", "shingles", F.explode(F.expr("sequence(0, spot.blocks - 1)")).alias("other"))
    dealt = dealt.select("doc_id", "shingles", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        found = link_block([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return dealt.groupBy("cell", "i", "j").applyInPandas(link, "a bigint, b bigint")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that similar documents lead to.

    Ids must be unique. A NULL text, or one without words, is alone.
    """
    sizes = stored(set_sizes(docs), "shingle_sets")
    classes = sizes.filter("set_key IS NOT NULL").groupBy("set_key")
    classes = stored(classes.agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles")), "equal_sets")
    placed = cells(docs, classes).join(classes, "set_key").select(F.col("first").alias("doc_id"), "cell", "n_shingles")
    links = links_in_cells(docs, stored(placed, "similar_cells"))
    groups = connected_components(stored(links, "similar_links"))
    named = classes.join(groups, F.col("first") == F.col("node"), "left")
    named = named.select("set_key", F.coalesce("cluster", "first").alias("component"))
    out = sizes.join(named, "set_key", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
