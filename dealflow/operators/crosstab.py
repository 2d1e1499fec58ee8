"""Dense cross-tabulations (sum, mean, distinct count) in long form.

A crosstab groups a table by factor columns and one column key (the year),
and reports a value for every cell of the grid *observed factor tuples x
observed column values*. Rules:

* Rows with a NULL factor or column key are left out.
* An absent cell is 0 for every statistic. A present cell whose measures are
  all NULL is 0 for ``sum`` and ``count`` and NULL for ``mean``.
* ``count`` counts the distinct non-NULL values of the measure.
* For ``mean``, a factor tuple or column value whose cells are all NULL is
  dropped from the grid.

The grid is built with one ``groupBy(...).pivot(...)`` shuffle over the
factors, so no cross join is needed; the pivot values are the observed column
values, a short list (calendar years) read from a small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("sum", "mean", "count")


def crosstab(
    df: DataFrame,
    how: str,
    factors: Sequence[str],
    measure: str,
    column: str = "year",
    value_name: str = "value",
    observed: Sequence | None = None,
) -> DataFrame:
    """Long-form dense crosstab: ``factors..., column, value``.

    ``observed`` may pass the column values present among the rows with all
    keys non-NULL (see ``observed_values``), saving a small job per table.
    """
    if how not in STATISTICS:
        raise ValueError(f"unknown statistic {how!r}; expected one of {STATISTICS}")
    factors = list(factors)
    keys = factors + [column]
    base = df.select(*keys, measure)
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    if how == "count":
        base = base.distinct()

    if observed is None:
        observed = [r[0] for r in base.select(column).distinct().orderBy(column).collect()]
    observed = sorted(observed)
    if not observed:
        schema_cols = [F.col(f) for f in factors] + [F.col(column)]
        value = F.lit(None).cast("bigint" if how == "count" else "double")
        return base.select(*schema_cols, value.alias(value_name)).limit(0)

    if how == "sum":
        stat = F.sum(measure)
    elif how == "mean":
        stat = F.avg(measure)
    else:
        stat = F.count(measure)
    grouped = base.groupBy(*factors) if factors else base.groupBy()
    wide = grouped.pivot(column, observed).agg(stat.alias("v"), F.count(F.lit(1)).alias("n"))

    # Back to long form: one (column value, v, n) triple per observed value.
    names = wide.columns
    triples = []
    for val in observed:
        v_col = f"{val}_v"
        n_col = f"{val}_n"
        if v_col not in names:
            raise RuntimeError(f"pivot produced no column for {val!r}")
        triples.append(F.struct(F.lit(val).alias("k"), F.col(f"`{v_col}`").alias("v"), F.col(f"`{n_col}`").alias("n")))
    long = wide.select(*factors, F.explode(F.array(*triples)).alias("t"))
    present = F.col("t.n").isNotNull()
    if how == "mean":
        value = F.when(present, F.col("t.v")).otherwise(F.lit(0.0))
    elif how == "sum":
        value = F.when(present, F.coalesce(F.col("t.v"), F.lit(0))).otherwise(F.lit(0))
    else:
        value = F.coalesce(F.col("t.v"), F.lit(0)).cast("bigint")
    if how == "sum" and dict(base.dtypes)[measure] in ("double", "float"):
        value = value.cast("double")
    out = long.select(*factors, F.col("t.k").alias(column), value.alias(value_name))

    if how == "mean":
        # Drop rows and columns of the grid whose every cell is NULL.
        tuples_kept = out.groupBy(*factors).agg(F.max(F.col(value_name).isNotNull()).alias("_keep")) if factors else None
        cols_kept = out.groupBy(column).agg(F.max(F.col(value_name).isNotNull()).alias("_keep"))
        out = out.join(cols_kept.where("_keep").drop("_keep"), column, "left_semi")
        if tuples_kept is not None:
            out = out.join(tuples_kept.where("_keep").drop("_keep"), factors, "left_semi")
    return out


def observed_values(df: DataFrame, factor_sets: Sequence[Sequence[str]], column: str = "year") -> list[list]:
    """For each factor set, the column values seen on rows whose factors and column are all non-NULL.

    One aggregation for all sets; each result is a short list (calendar years).
    """
    aggs = []
    for i, fs in enumerate(factor_sets):
        cond = F.col(column).isNotNull()
        for f in fs:
            cond = cond & F.col(f).isNotNull()
        aggs.append(F.collect_set(F.when(cond, F.col(column))).alias(f"s{i}"))
    row = df.agg(*aggs).first()
    return [sorted(row[f"s{i}"]) for i in range(len(factor_sets))]


def to_wide(long: DataFrame, factors: Sequence[str], column: str = "year", value: str = "value") -> DataFrame:
    """The report view: one row per factor tuple, one column per column value."""
    values = [r[0] for r in long.select(column).distinct().orderBy(column).collect()]
    return long.groupBy(*factors).pivot(column, values).agg(F.first(value)).orderBy(*factors)


def densify(agg: DataFrame, factors: Sequence[str], column: str, fills: dict) -> DataFrame:
    """Complete an aggregated long frame to the grid *observed factor tuples x observed column values*.

    ``agg`` holds one row per observed cell; cells absent from it get the
    ``fills`` value for each measure, while present cells keep their values
    (NULL included). One pivot shuffle over the factors; no cross join.
    """
    factors = list(factors)
    measures = [c for c in agg.columns if c not in factors and c != column]
    observed = [r[0] for r in agg.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
    if not observed:
        return agg.limit(0)
    wide = agg.groupBy(*factors).pivot(column, observed).agg(F.first(F.struct(*measures)).alias("s"))
    cells = [F.struct(F.lit(v).alias("k"), F.col(f"`{v}`").alias("s")) for v in observed]
    long = wide.select(*factors, F.explode(F.array(*cells)).alias("t"))
    dtypes = dict(agg.dtypes)
    out = []
    for m in measures:
        fill = F.lit(fills[m]).cast(dtypes[m]) if m in fills else F.lit(None).cast(dtypes[m])
        out.append(F.when(F.col("t.s").isNull(), fill).otherwise(F.col(f"t.s.{m}")).alias(m))
    return long.select(*factors, F.col("t.k").alias(column), *out)
