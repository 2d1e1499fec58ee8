"""Sharding that keeps linked documents together, by balanced label propagation.

Documents that share a group (here: equal texts) are linked. They start spread
evenly over the shards. In each round every group looks at where its members
are and wants the others to join a larger part. Shards exchange equal numbers of
such rows, in pairs or in rings, and take more only where they have room, so
every shard stays within its size. Rows without links go last and level the
shards, so their counts differ by one at most.

Only DataFrame functions are used, on rows of a few bytes per document. A group
larger than a shard fills one shard after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.common import stored, with_positions
from dealflow.sources.tables import read_table

# Rounds without a move after which no further one is expected; each tries other targets.
IDLE_ROUNDS = 3


def _loads(state: DataFrame) -> dict[int, int]:
    return {r["shard"]: r["n"] for r in state.groupBy("shard").agg(F.count("*").alias("n")).collect()}


def _wishes(state: DataFrame, turn: int, room: dict[int, int]) -> DataFrame:
    """Per group and shard, another shard that holds no less of the group.

    By turns it is the one that holds most, the one with room that holds most, and any.
    """
    parts = state.groupBy("grp", "shard").agg(F.count("*").alias("n"))
    # Equal parts are told apart by a hash, another one each time, so that both directions find partners.
    chance = F.xxhash64("grp", "shard", F.lit(turn))
    parts = parts.withColumn("weight", F.struct("n", chance.alias("chance"), "shard"))
    has_room = F.col("shard").isin([s for s, n in room.items() if n > 0])
    rank = [F.col("weight"), F.when(has_room, F.col("weight")), F.col("weight.chance")][turn % 3]
    goal = F.max_by("weight", rank).over(Window.partitionBy("grp"))
    return parts.withColumn("goal", goal).filter("goal > weight").select("grp", "shard", F.col("goal.shard").alias("to"))


def exchange(demand: dict[tuple[int, int], int], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many of the rows that want to move from one shard to another can do so at once.

    First rows change places along rings of two or more shards, which alters no
    load. What is left has no rings, and moves as far as there is room.
    """
    rest, flow = dict(demand), dict.fromkeys(demand, 0)
    ahead: dict[int, list[int]] = {}
    for a, b in sorted(demand):
        ahead.setdefault(a, []).append(b)
    for start in sorted(ahead):
        path = [start]
        while path:
            onward = ahead.get(path[-1])
            if not onward:
                path.pop()
                if path:
                    ahead[path[-1]].pop()
            elif onward[-1] not in path:
                path.append(onward[-1])
            else:
                path = path[path.index(onward[-1]) :] if path[0] == onward[-1] else path
                at = path.index(onward[-1])
                ring = list(zip(path[at:], [*path[at + 1 :], path[at]]))
                n = min(rest[e] for e in ring)
                for e in ring:
                    rest[e] -= n
                    flow[e] += n
                    if not rest[e]:
                        ahead[e[0]].pop()
                path = path[: at + 1]
    room, moved = dict(room), True
    while moved:
        moved = False
        for (a, b), n in rest.items():
            if (x := min(n, room[b])) > 0:
                rest[a, b] -= x
                flow[a, b] += x
                room[a] += x
                room[b] -= x
                moved = True
    return {e: n for e, n in flow.items() if n}


def propagate(linked: DataFrame, capacity: dict[int, int]) -> DataFrame:
    """Move the members of each group together until nobody wants to move or can.

    ``linked`` has ``id``, ``member``, ``grp`` and ``shard``. It lies within
    ``capacity`` and every round keeps it there. Each move joins a part that is no
    smaller, so the number of links between shards falls in every round with a move.
    """
    loads = _loads(linked)
    room = {s: n - loads.get(s, 0) for s, n in capacity.items()}
    turn = idle = 0
    while idle < IDLE_ROUNDS:
        moves = stored(linked.join(_wishes(linked, turn, room), ["grp", "shard"], "left"), "shard_moves")
        counts = moves.filter("to IS NOT NULL").groupBy("shard", "to").agg(F.count("*").alias("n")).collect()
        demand = {(r["shard"], r["to"]): r["n"] for r in counts}
        flow = exchange(demand, room)
        for (a, b), n in flow.items():
            room[a] += n
            room[b] -= n
        turn, idle = turn + 1, 0 if flow else idle + 1
        if flow:
            movers = with_positions(moves.filter("to IS NOT NULL"), sum(demand.values()), ["shard", "to"], ["id", "member"], "place")
            quota = F.lit(0)
            for (a, b), n in flow.items():
                quota = F.when((F.col("shard") == a) & (F.col("to") == b), n).otherwise(quota)
            moved = movers.withColumn("shard", F.when(F.col("place") < quota, F.col("to")).otherwise(F.col("shard")))
            linked = moves.filter("to IS NULL").select(*linked.columns).unionByName(moved.select(*linked.columns))
            linked = stored(linked, "shard_state")
    return linked


def shard_rows(rows: DataFrame, n_shards: int) -> DataFrame:
    """Assign every row of ``rows`` a ``shard`` and a gapless ``slot`` within it.

    ``rows`` has ``id``, ``member`` (tells rows of equal id apart) and ``grp``;
    rows of one group are linked, a NULL group links nothing. Row counts of the
    shards differ by one at most; with fewer rows than shards some stay empty.
    Other columns are kept and must be small. ``rows`` is read several times and
    must give the same rows each time.
    """
    groups = rows.filter("grp IS NOT NULL").groupBy("grp").agg(F.count("*").alias("grp_size")).filter("grp_size > 1")
    tagged = stored(rows.join(groups, "grp", "left"), "shard_rows")
    counts = tagged.agg(F.count("*").alias("all"), F.count("grp_size").alias("linked")).first()
    total, n_linked = counts["all"], counts["linked"]
    capacity = {s: total // n_shards + (s < total % n_shards) for s in range(n_shards)}
    linked = with_positions(tagged.filter("grp_size IS NOT NULL"), n_linked, [], ["id", "member"], "place")
    linked = stored(linked.withColumn("shard", (F.col("place") % n_shards).cast("int")).drop("place"), "shard_start")
    if n_linked:
        linked = propagate(linked, capacity)
    loads = _loads(linked)
    # Single rows fill what is left: the first shard up to its capacity, then the next.
    single = with_positions(tagged.filter("grp_size IS NULL"), total - n_linked, [], ["id", "member"], "place")
    bounds, filled = [], 0
    for s in range(n_shards):
        filled += capacity[s] - loads.get(s, 0)
        bounds.append(filled)
    shard = F.lit(n_shards - 1)
    for s in reversed(range(n_shards - 1)):
        shard = F.when(F.col("place") < bounds[s], F.lit(s)).otherwise(shard)
    single = single.withColumn("shard", shard.cast("int")).drop("place")
    placed = stored(linked.unionByName(single), "shard_placed")
    return with_positions(placed, total, ["shard"], ["id", "member"], "slot").drop("grp_size")


def shard_documents(spark: SparkSession, sf_dir: str, n_shards: int = 8) -> DataFrame:
    """Deal all documents into shards of equal row counts, copies of one text together where they fit."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        F.col("doc_id").alias("id"),
        F.crc32(text).alias("member"),
        F.md5(text).alias("grp"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
    )
    placed = shard_rows(docs, n_shards)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("member").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("grp").alias("text_md5"),
    )
