"""URL filters: all wildcard rules at once, by a bit-parallel automaton.

A rule is a glob over ``.host/path``: ``*`` stands for any run without a slash
and ``**`` for any run. Every character of every rule owns one bit. Reading one
character of a URL moves all rules on together with a shift and a mask, so the
cost per URL does not grow with the number of rules until they fill another
64-bit word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``host`` and its subdomains below ``path``, or a free ``glob``; ``action`` is allow or block."""

    action: str
    host: str = ""
    path: str = ""
    glob: str = ""

    @property
    def name(self) -> str:
        return self.glob or self.host + self.path

    @property
    def pattern(self) -> str:
        return self.glob or f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Runs any number of globs over a batch of strings and tells which ones match.

    ``step[c]`` holds the bits that character ``c`` may enter, ``stay[c]`` those
    that it may remain in (the wildcards).
    """

    def __init__(self, globs: list[str]):
        bits: list[tuple[str, int]] = []  # kind ("start", "one", "run", "any") and byte
        self.ends: list[list[int]] = []
        for glob in globs:
            bits.append(("start", 0))
            ends, raw, i = [len(bits) - 1], glob.encode(), 0
            while i < len(raw):
                if raw[i : i + 1] == b"*":
                    kind = "any" if raw[i : i + 2] == b"**" else "run"
                    i += 2 if kind == "any" else 1
                    bits.append((kind, 0))
                    ends.append(len(bits) - 1)  # a wildcard may stand for nothing
                else:
                    bits.append(("one", raw[i]))
                    ends = [len(bits) - 1]
                    i += 1
            self.ends.append(ends)
        self.words = (len(bits) + 63) // 64
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.wild = np.zeros(self.words, np.uint64)
        self.longest_wild_run = 0
        run = 0
        for at, (kind, byte) in enumerate(bits):
            word, bit = at // 64, np.uint64(1 << (at % 64))
            run = run + 1 if kind in ("run", "any") else 0
            self.longest_wild_run = max(self.longest_wild_run, run)
            if kind == "start":
                self.start[word] |= bit
            elif kind == "one":
                self.step[byte, word] |= bit
            else:
                self.wild[word] |= bit
                allowed = np.array([kind == "any" or c != ord("/") for c in range(256)])
                self.stay[allowed, word] |= bit

    @staticmethod
    def _shift(state: np.ndarray) -> np.ndarray:
        moved = state << np.uint64(1)
        moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
        return moved

    def _through_wildcards(self, state: np.ndarray) -> np.ndarray:
        """Enter wildcards without reading a character."""
        for _ in range(self.longest_wild_run):
            state |= self._shift(state) & self.wild
        return state

    def matches(self, texts: list[str]) -> np.ndarray:
        """A boolean row per text with a column per glob. Each glob must cover the whole text."""
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        size = np.array([len(b) for b in raw], np.int64)
        order = np.argsort(-size, kind="stable")
        data = np.frombuffer(b"".join(raw), np.uint8)
        begin = np.concatenate([[0], np.cumsum(size)[:-1]]).astype(np.int64)[order] if len(raw) else size
        size = size[order]
        state = self._through_wildcards(np.tile(self.start, (len(raw), 1)))
        # Texts are ordered by length, so those that still have a character at ``at`` come first.
        still = len(raw)
        for at in range(int(size[0]) if len(raw) else 0):
            while size[still - 1] <= at:
                still -= 1
            c = data[begin[:still] + at]
            now = state[:still]
            state[:still] = self._through_wildcards((self._shift(now) & self.step[c]) | (now & self.stay[c]))
        found = np.zeros((len(raw), len(self.ends)), bool)
        for g, ends in enumerate(self.ends):
            for e in ends:
                found[order, g] |= (state[:, e // 64] >> np.uint64(e % 64)) & np.uint64(1) == 1
        return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(urls: DataFrame, rules: list[UrlRule], fallback: list[UrlRule], default: str = "allow") -> DataFrame:
    """Judge the ``url`` column of ``urls``; adds ``host``, ``path``, ``rule`` and ``verdict``.

    The longest host rule that fits decides. Where none fits, the first free
    glob of ``fallback`` that matches does, and else ``default``; ``rule`` is
    NULL then. A NULL url, or one without ``://``, has an empty host and path.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.host) - len(r.path), r.name))
    every = [*ranked, *fallback]
    names = [r.name for r in ranked] + [None] * len(fallback)
    actions = [r.action for r in every]
    automaton = GlobAutomaton([r.pattern for r in every])

    @F.pandas_udf("int")
    def first_match(canonical: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in canonical:
            found = automaton.matches(batch.tolist())
            yield pd.Series(np.where(found.any(axis=1), found.argmax(axis=1), -1), dtype="int32")

    parts = urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    hit = parts.withColumn("_hit", first_match(F.concat(F.lit("."), F.col("host"), F.col("path"))))
    pick = F.col("_hit") + 2  # the first entry stands for no match
    return (
        hit.withColumn("rule", F.element_at(F.array(F.lit(None).cast("string"), *[F.lit(n) for n in names]), pick))
        .withColumn("verdict", F.element_at(F.array(F.lit(default), *[F.lit(a) for a in actions]), pick))
        .drop("_hit")
    )


# Site rules, and globs for hosts that advertise rather than inform.
SITE_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
ADVERT_GLOBS = [
    UrlRule("block", glob="*casino*/**"),
    UrlRule("block", glob="*cheap-*/**"),
    UrlRule("block", glob="*-pills.*/**"),
]


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address, with the site rule that decided."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    judged = filter_urls(pages, SITE_RULES, ADVERT_GLOBS)
    return judged.select("page_id", "host", "path", "rule", "verdict")
