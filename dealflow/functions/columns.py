"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; the one exception is ``normalize_name``, which needs Unicode
NFKC normalisation and runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dealflow import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_of(country: str | Column, unknown_codes: Iterable[str] = ()) -> Column:
    """Map a country code to USA, China, Unknown or ROW.

    Codes compare exactly. NULL is Unknown, and so is any code listed in
    ``unknown_codes`` (investors use ``("UN",)``; targets use none).
    """
    c = col(country)
    unknown = c.isNull()
    codes = list(unknown_codes)
    if codes:
        unknown = unknown | c.isin(codes)
    return (
        F.when(c.isin(list(config.USA_CODES)), F.lit("USA"))
        .when(c.isin(list(config.CHINA_CODES)), F.lit("China"))
        .when(unknown, F.lit("Unknown"))
        .otherwise(F.lit("ROW"))
    )


def is_china(country: str | Column) -> Column:
    """1 when the code is a Chinese one, else 0 (NULL included)."""
    return F.when(col(country).isin(list(config.CHINA_CODES)), 1).otherwise(0)


def category_flag(code: str | Column, members: Iterable[int]) -> Column:
    """1 when the code is in ``members``; 0 otherwise, NULL included."""
    return F.when(col(code).isin(list(members)), 1).otherwise(0)


def missing_flag(c: str | Column) -> Column:
    """1 when the value is NULL, else 0."""
    return col(c).isNull().cast("int")


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by the mapping; other values, NULL included, pass."""
    c = col(c)
    if not mapping:
        return c
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new)))
    return expr.otherwise(c)


def prefer(*cols: str | Column) -> Column:
    """The first non-NULL value, so that a more trusted source overrides."""
    return F.coalesce(*[col(c) for c in cols])


def to_millions(c: str | Column, unit: float) -> Column:
    """Convert an amount in ``unit`` (1 for dollars, 1000 for thousands) to millions."""
    return col(c).cast("double") / F.lit(1_000_000.0 / unit)


def full_description(short: str | Column, long: str | Column) -> Column:
    """Short and long text joined by a space; NULL when either is NULL."""
    return F.concat(col(short), F.lit(" "), col(long))


def composite_key(*cols: str | Column, sep: str = "|") -> Column:
    """A delimited text key; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col(c).cast("string"))
    return F.concat(*parts)


def keyword_match(text: str | Column, keywords: Iterable[str] = config.AI_KEYWORDS) -> Column:
    """True when the text contains any keyword, ignoring case; NULL text is NULL."""
    wanted = [kw.lower() for kw in keywords]
    # The lambda's argument keeps the lower-case text, so that it is made once for all keywords.
    return F.exists(F.array(F.lower(col(text))), lambda t: reduce(or_, [F.instr(t, kw) > 0 for kw in wanted]))


def keyword_excerpt(text: str | Column, keywords: Iterable[str] = config.AI_KEYWORDS, end: bool = False) -> Column:
    """A short text that can replace ``text`` in a ``full_description`` without changing its ``keyword_match``.

    It is a keyword if the text has one, else the start of the text (for the
    short text, which comes first, its ``end``), as a keyword may reach into the
    other text.
    """
    wanted = [kw.lower() for kw in keywords]
    reach = F.lit(max(map(len, wanted)))
    edge = (F.right if end else F.left)(F.lower(col(text)), reach)
    return F.when(keyword_match(text, wanted), F.lit(wanted[0])).otherwise(edge)


def difference_bucket(diff: str | Column, tolerance: float = 0.5) -> Column:
    """Class a difference as zero, small (within the tolerance) or large."""
    d = F.abs(col(diff))
    return (
        F.when(d == 0, F.lit("zero"))
        .when(d <= F.lit(tolerance), F.lit("small"))
        .otherwise(F.lit("large"))
    )


def normalize_name(c: str | Column) -> Column:
    """NFKC-normalised, case-folded name with white space collapsed.

    Empty results become NULL so that they never match. The vectorised UDF
    is built inside this call so that executors receive it by value and need
    no copy of this package.
    """

    def normalize(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None or (isinstance(v, float) and v != v):
                return None
            n = " ".join(unicodedata.normalize("NFKC", v).casefold().split())
            return n or None

        return s.map(one)

    return F.pandas_udf(normalize, StringType())(col(c))
