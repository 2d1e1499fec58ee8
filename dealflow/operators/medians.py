"""Exact medians of distinct amounts and hierarchical imputation.

A stratum's median is taken over its *distinct* disclosed amounts, so
1, 1, 1, 4, 10, 20 gives 7. Amounts are deduplicated per stratum first (a
shuffle on (stratum, amount) that map-side combines repeated amounts). The
median itself never gathers a stratum in one task: a mergeable quantile
sketch brackets the middle ranks and only the values inside the bracket are
ranked, so a stratum holding a third of all rounds costs no more than any
other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import cut_lineage


def distinct_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per stratum with all keys non-NULL: number of distinct amounts and their median."""
    keys = list(keys)
    d = df.select(*keys, value).where(F.col(value).isNotNull())
    for k in keys:
        d = d.where(F.col(k).isNotNull())
    return grouped_median(d.distinct(), keys, value)


def _join_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` treating NULL keys as equal (grouping sets leave NULLs in unused keys)."""
    b2 = b.select(*[F.col(k).alias(f"_j_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    cond = [a[k].eqNullSafe(b2[f"_j_{k}"]) for k in keys]
    return a.join(b2, cond, "inner").drop(*[f"_j_{k}" for k in keys])


def middle_values(d: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Number of values per group and those around its middle, without gathering a group in one task.

    A mergeable quantile sketch per group (partially aggregated on every
    executor, rank error at most n / ``accuracy``) brackets the middle with ten
    times that error to spare. Values outside the bracket are only counted, and
    equal ones inside are counted together, so a single small array per group is
    left. ``low`` and ``high`` are the neighbours of the middle value ``mid`` for
    an odd ``n``; for an even one they are the two middle values and ``mid`` is
    NULL. NULL keys form groups of their own.
    """
    keys = list(keys)
    slack = 10.0 / accuracy
    stats = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, [0.5 - slack, 0.5 + slack], accuracy).alias("_b")
    )
    v = F.col(value)
    side = F.when(v < F.col("_b")[0], -1).when(v > F.col("_b")[1], 1).otherwise(0)
    near = (
        _join_keys(d, stats, keys)
        .select(*keys, "n", v.alias("_v"), side.alias("_side"))
        .groupBy(*keys, "n", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_inside"))
        .agg(F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_max"), F.min("_v").alias("_min"))
    )

    def on(where: int, c: str) -> Column:
        return F.when(F.col("_side") == where, F.col(c))

    small = near.groupBy(*keys, "n").agg(
        F.coalesce(F.sum(on(-1, "_c")), F.lit(0)).alias("_below"),
        F.max(on(-1, "_max")).alias("_previous"),
        F.min(on(1, "_min")).alias("_next"),
        F.sum(on(0, "_c")).alias("_width"),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.struct("_inside", "_c")))).alias("_values"),
    )

    def ranked(k: str) -> Column:
        inside = (
            f"aggregate(_values, struct(_below AS seen, CAST(NULL AS DOUBLE) AS v), (a, x) -> struct(a.seen + x._c AS seen, "
            f"IF(a.seen < {k} AND {k} <= a.seen + x._c, CAST(x._inside AS DOUBLE), a.v) AS v), a -> a.v)"
        )
        return F.expr(
            f"CASE WHEN {k} = _below THEN _previous WHEN {k} = _below + _width + 1 THEN _next "
            f"WHEN {k} < _below OR {k} > _below + _width THEN raise_error('a quantile sketch missed the middle of its group') "
            f"ELSE {inside} END"
        )

    return small.select(
        *keys, "n", ranked("(n div 2)").alias("low"), F.when(F.expr("n % 2 = 1"), ranked("(n div 2 + 1)")).alias("mid"),
        ranked("(n div 2 + 1 + n % 2)").alias("high"),
    )


def grouped_median(d: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact interpolated median of ``value`` per group, however large the group.

    Returns ``keys..., distinct_amounts, median``; ``d`` holds one row per (group,
    value) for a median of distinct values.
    """
    middle = middle_values(d, keys, value, accuracy)
    median = F.coalesce("mid", (F.col("low") + F.col("high")) / 2)
    return middle.select(*keys, F.col("n").alias("distinct_amounts"), median.alias("median"))


def medians_by_level(df: DataFrame, levels: Sequence[Sequence[str]], value: str) -> list[DataFrame]:
    """Distinct-amount medians for every stratum level in one pass.

    A grouping-sets aggregation deduplicates (stratum, amount) for all levels
    with one shuffle, and a second aggregation takes the medians; each level's
    table is then a filter on the grouping id. Strata with a NULL key are left
    out.
    """
    keys: list[str] = []
    for lvl in levels:
        for k in lvl:
            if k not in keys:
                keys.append(k)
    cols = keys + [value]
    base = df.select(*cols).where(F.col(value).isNotNull())
    sets = [list(lvl) + [value] for lvl in levels]
    d = base.groupingSets(sets, *cols).agg(F.grouping_id().alias("_gid"))
    # Every level reads this table of strata; written once, it is not computed again for each.
    meds = cut_lineage(grouped_median(d, ["_gid", *keys], value))
    out = []
    m = len(cols)
    for lvl in levels:
        gid = sum(1 << (m - 1 - j) for j, c in enumerate(cols) if c not in lvl and c != value)
        cond = F.col("_gid") == gid
        for k in lvl:
            cond = cond & F.col(k).isNotNull()
        out.append(meds.where(cond).select(*lvl, "distinct_amounts", "median"))
    return out


def impute_hierarchical(
    df: DataFrame,
    value: str,
    levels: Sequence[Sequence[str]],
    source: DataFrame | None = None,
    source_value: str | None = None,
    out: str = "imputed",
    level_col: str = "level",
) -> DataFrame:
    """Add the median of the first stratum level that applies to each row.

    Medians come from ``source`` (default ``df``) and its ``source_value``
    column, so that they can be computed over a wider population than the
    rows being imputed. Imputed values never feed a later level. ``out`` is
    the value itself when present, else the first available median; ``level``
    is 0 for a present value, the 1-based level used, or NULL with no median.
    NULL keys never match a stratum. The median tables hold one row per
    stratum, so the joins are broadcast when they are small.
    """
    source = df if source is None else source
    source_value = source_value or value
    src = source.select(*{k for lvl in levels for k in lvl}, F.col(source_value).alias("_amount"))
    tables = medians_by_level(src, levels, "_amount")
    meds = []
    for i, (lvl, m) in enumerate(zip(levels, tables), 1):
        lvl = list(lvl)
        df = df.join(m.select(*lvl, F.col("median").alias(f"_med{i}")), lvl, "left")
        meds.append(f"_med{i}")
    est = F.coalesce(F.col(value), *[F.col(m) for m in meds])
    lvl_expr = F.when(F.col(value).isNotNull(), F.lit(0))
    for i, m in enumerate(meds, 1):
        lvl_expr = lvl_expr.when(F.col(m).isNotNull(), F.lit(i))
    return df.withColumn(out, est).withColumn(level_col, lvl_expr.cast("int")).drop(*meds)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 100_000) -> list[float | None]:
    """Exact interpolated quantiles of one column without gathering it in one place.

    A mergeable quantile sketch (``percentile_approx``, rank error at most
    n / ``accuracy``) brackets the wanted ranks; the values inside the bracket
    (about 2n / accuracy distinct values) are ranked exactly, and the values
    below it are only counted. If a bracket misses its rank it is widened and
    retried. Only a handful of scalars reach the driver.
    """
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = v.count()
    if n == 0:
        return [None for _ in probs]
    out: list[float | None] = []
    for p in probs:
        pos = p * (n - 1)  # 0-based interpolation position
        lo_rank, hi_rank = int(pos // 1), min(int(-(-pos // 1)), n - 1)
        frac = pos - lo_rank
        slack = n // accuracy + 2
        while True:
            q_lo = max(0.0, (lo_rank - slack) / n)
            q_hi = min(1.0, (hi_rank + slack + 1) / n)
            b = v.agg(F.percentile_approx("v", [q_lo, q_hi], accuracy).alias("b")).first()["b"]
            lo = b[0] if q_lo > 0 else None
            hi = b[1] if q_hi < 1 else None
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("v") >= lo)
            if hi is not None:
                cond = cond & (F.col("v") <= hi)
            below = 0 if lo is None else v.where(F.col("v") < lo).count()
            cands = v.where(cond)
            m = cands.count()
            if below <= lo_rank and hi_rank < below + m:
                # Rank distinct values (ties collapse, so this stays small) and
                # read the value whose cumulative count reaches each rank.
                counts = cands.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
                w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
                cum = counts.withColumn("cum", F.sum("c").over(w))
                picks = []
                for r in (lo_rank - below + 1, hi_rank - below + 1):
                    picks.append(cum.where(F.col("cum") >= r).agg(F.min("v")).first()[0])
                out.append(picks[0] + (picks[1] - picks[0]) * frac)
                break
            slack *= 4
    return out


def leave_one_out(df: DataFrame, levels: Sequence[Sequence[str]], value: str) -> DataFrame:
    """Estimate every known value from all the others, by the rule that fills in missing ones.

    A row's own value is hidden and the hierarchical median taken of what is
    left. Rows with equal keys and value have the same estimate, so the result
    has one row for each such set: its keys, ``value``, ``rows``, ``level`` (0 if
    no level applies) and ``estimate``.

    Hiding a value changes a median only if no other row of the stratum has it.
    The median then moves to a neighbour of the middle, on the side away from the
    hidden value, so three middle values per stratum tell every estimate.
    """
    keys = list(dict.fromkeys(k for level in levels for k in level))
    sets = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows"))
    types = dict(df.select(*keys).dtypes)

    def stratum(i: int, level: Sequence[str]) -> Column:
        own = [(F.col(k) if k in level else F.lit(None).cast(types[k])).alias(f"_{k}") for k in keys]
        known = reduce(and_, [F.col(k).isNotNull() for k in level])
        return F.when(known, F.struct(F.lit(i).alias("level"), *own))

    strata = ["level", *(f"_{k}" for k in keys)]
    options = F.filter(F.array(*[stratum(i, level) for i, level in enumerate(levels, 1)]), lambda s: s.isNotNull())
    spread = cut_lineage(sets.select("*", F.inline_outer(options)))
    middle = middle_values(spread.where("level IS NOT NULL").select(*strata, value).distinct(), strata, value)

    hidden, low, mid, high = (F.col(c) for c in (value, "low", "mid", "high"))
    same = F.sum("rows").over(Window.partitionBy(*strata, value)) > 1
    estimate = (
        F.when(F.col("_same"), F.coalesce(mid, (low + high) / 2))
        .when(mid.isNull(), F.when(hidden <= low, high).otherwise(low))
        .when(hidden < mid, (mid + high) / 2)
        .when(hidden > mid, (low + mid) / 2)
        .otherwise((low + high) / 2)
    )
    guessed = _join_keys(spread.where("level IS NOT NULL").withColumn("_same", same), middle, strata)
    best = F.min(F.when(F.col("_e").isNotNull(), F.struct("level", F.col("_e").alias("estimate"))))
    without = spread.where("level IS NULL").select(*keys, value, "rows", "level")
    return (
        guessed.select(*keys, value, "rows", "level", estimate.alias("_e"))
        .unionByName(without, allowMissingColumns=True)
        .groupBy(*keys, value, "rows")
        .agg(best.alias("_best"))
        .select(*keys, value, "rows", F.coalesce("_best.level", F.lit(0)).alias("level"), "_best.estimate")
    )
