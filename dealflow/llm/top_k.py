"""Exact top-k search by inner product over a bit-sliced index.

The index holds vectors in blocks. Within a block, every bit of every component
is one bitmap over the vectors (a slice). A query adds up the slices that belong
to the bits of its own components, with bitmap arithmetic, and gets the scores of
the whole block as slices again. Going down from the most significant slice
finds the score that the top rows reach. The lowest bits of the components are
left out of the sum, so rows close to that score are settled by their exact
inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.common import stored
from dealflow.sources.tables import read_table

SCALE = 1024
# Vectors per block of the index, and queries that meet a block at a time.
BLOCK, QUERIES = 16_384, 4_096
# Slices per component that take part in the sum.
SLICES = 8

INDEX = "dims int, block int, n int, low binary, shift int, slices binary, ids binary, vectors binary"


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as integers, floor(1024 x); rows without a usable vector are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    out = vectors.filter(F.col("embedding").isNotNull()).filter(usable).select("vec_id", whole.alias("vector"))
    return out.withColumn("dims", F.size("vector"))


def slice_block(vectors: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """The smallest value of each component, the number of bits left out, and the bitmaps above them.

    The bitmaps have the shape (component, bit, word).
    """
    low = vectors.min(axis=0)
    above = (vectors - low).astype(np.uint64)
    width = int(above.max()).bit_length() if above.size else 0
    shift = max(0, width - SLICES)
    n_words = (len(vectors) + 63) // 64
    bits = np.zeros((vectors.shape[1], max(width - shift, 1), n_words * 64), bool)
    for b in range(width - shift):
        bits[:, b, : len(vectors)] = (above >> np.uint64(b + shift)).T & np.uint64(1)
    return low, shift, np.packbits(bits, axis=2, bitorder="little").view("<u8")


def add_up(terms: dict[int, np.ndarray], n_words: int) -> list[np.ndarray]:
    """Sum bitmaps, given by the power of two that they count for, into slices from bit 0 up."""
    total, carried, power = [], np.zeros((0, n_words), np.uint64), 0
    while power <= max(terms, default=-1) or len(carried):
        maps, carried = np.concatenate([carried, terms.get(power, carried[:0])]), []
        while len(maps) > 1:
            # Three bitmaps of one power make one of this power and one of the next.
            if len(maps) == 2:
                carried.append(maps[:1] & maps[1:])
                maps = maps[:1] ^ maps[1:]
                break
            third = len(maps) // 3
            a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
            half = a ^ b
            carried.append((a & b) | (half & c))
            maps = np.concatenate([half ^ c, maps[3 * third :]])
        total.append(maps[0] if len(maps) else np.zeros(n_words, np.uint64))
        carried = np.concatenate(carried) if carried else np.zeros((0, n_words), np.uint64)
        power += 1
    return total


def at_least(total: list[np.ndarray], least: int, every: np.ndarray) -> np.ndarray:
    """The rows whose sum is ``least`` or more."""
    if least <= 0:
        return every
    if least.bit_length() > len(total):
        return np.zeros_like(every)
    above, equal = np.zeros_like(every), every
    for bit in reversed(range(len(total))):
        if least >> bit & 1:
            equal = equal & total[bit]
        else:
            above, equal = above | (equal & total[bit]), equal & ~total[bit]
    return above | equal


def kth_sum(total: list[np.ndarray], k: int, every: np.ndarray) -> int:
    """The largest number that at least ``k`` rows reach, from the most significant slice down."""
    above, equal, value = 0, every, 0
    for bit in reversed(range(len(total))):
        ones = equal & total[bit]
        n = int(np.bitwise_count(ones).sum())
        if above + n >= k:
            equal, value = ones, value | 1 << bit
        else:
            above, equal = above + n, equal & ~total[bit]
    return value


def top_rows(query: np.ndarray, low: np.ndarray, shift: int, slices: np.ndarray, n: int, k: int) -> np.ndarray:
    """Row numbers of a block that hold its ``k`` best inner products with ``query``, and some near them."""
    every = np.packbits(np.arange(slices.shape[2] * 64) < n, bitorder="little").view("<u8")
    if n <= k or not len(query):
        return np.arange(n)
    # A negative component counts the bits that are not set, which keeps all terms positive.
    maps = np.where((query < 0)[:, None, None], ~slices, slices)
    size, terms = np.abs(query), {}
    for q_bit in range(int(size.max()).bit_length()):
        own = (size >> q_bit & 1).astype(bool)
        for bit in range(slices.shape[1]) if own.any() else ():
            terms.setdefault(q_bit + bit, []).append(maps[own, bit])
    total = add_up({p: np.concatenate(m) for p, m in terms.items()}, slices.shape[2])
    # Bits left out change a score by at most this many units of the sum.
    slack = -(-int(size.sum()) * ((1 << shift) - 1) >> shift)
    near = at_least(total, kth_sum(total, k, every) - slack, every)
    return np.flatnonzero(np.unpackbits(near.view("u1"), bitorder="little"))


def build_index(vectors: DataFrame, n: int) -> DataFrame:
    """Bit-sliced blocks of the ``n`` quantised ``vectors``; vectors of different length never share one."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        dims = int(rows["dims"].iloc[0])
        data = np.array(rows["vector"].tolist(), "<i8").reshape(len(rows), dims)
        low, shift, slices = slice_block(data) if dims else (data[:0], 0, np.zeros((0, 1, 1), "<u8"))
        ids = rows["vec_id"].to_numpy("<i8")
        values = [dims, int(rows["block"].iloc[0]), len(rows), low.tobytes(), shift, slices.tobytes(), ids.tobytes(), data.tobytes()]
        return pd.DataFrame([values], columns=[c.split()[0] for c in INDEX.split(", ")])

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n // BLOCK + 1)).cast("int"))
    return dealt.groupBy("dims", "block").applyInPandas(build, INDEX)


def search(index: DataFrame, queries: DataFrame, n_queries: int, k: int = 10) -> DataFrame:
    """The ``k`` best vectors of ``index`` for each row of ``queries``, without the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. Blocks of queries meet blocks of the index, so a task holds one of
    each, and every meeting yields ``k`` rows per query at most. Scores must fit
    into 64 bits.
    """
    groups = n_queries // QUERIES + 1
    batches = queries.withColumn("batch", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    packed = batches.groupBy("dims", "batch").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    blocks = index.select("dims", F.col("block").alias("met")).distinct()
    left = index.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = packed.join(blocks, "dims")

    def meet(key: tuple, index_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index_rows) and len(query_rows):
            row = index_rows.iloc[0]
            ids, data = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["vectors"], "<i8").reshape(row["n"], row["dims"])
            low = np.frombuffer(row["low"], "<i8")
            slices = np.frombuffer(row["slices"], "<u8").reshape(row["dims"], -1, (row["n"] + 63) // 64) if row["dims"] else low
            for q in query_rows["queries"].iloc[0]:
                vector = np.array(q["vector"], np.int64)
                at = top_rows(vector, low, int(row["shift"]), slices, int(row["n"]), k + 1) if row["dims"] else np.arange(row["n"])
                at = at[ids[at] != q["vec_id"]]
                scores = data[at] @ vector
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": q["vec_id"], "vec_id": ids[at][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pairs = left.groupBy("dims", "block", "batch").cogroup(right.groupBy("dims", "met", "batch"))
    found = pairs.applyInPandas(meet, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth of them."""
    vectors = stored(quantised(read_table(spark, sf_dir, "embeddings")), "quantised_vectors")
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    n, n_queries = vectors.agg(F.count("*"), F.count(F.when(F.col("vec_id") % 100 == 0, 1))).first()
    index = stored(build_index(vectors, n), "bit_sliced_index")
    return search(index, queries, n_queries)
