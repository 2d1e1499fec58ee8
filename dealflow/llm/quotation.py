"""Conversations from messages that quote each other.

A message tells what it answers only by the text it quotes: ``>`` before each
line of the message answered, ``> >`` before what that one answered. People quote
one paragraph, or answer between several. So every quoted paragraph is hashed by
itself, in normal form, and the original is the message that holds most of them.
Following the answers gives each conversation in order, without its quotes.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.common import bind, stored
from dealflow.operators.graph import follow_parents

MARKS = r"^(?:[ \t]*>)+ ?"
# The line that mail programs put above a quote.
ATTRIBUTION = r"(?i)^on .{1,200} wrote:\s*$"


def quote_levels(text: Column, levels: int = 3) -> Column:
    """The text at quote level 0 (the message's own) to ``levels`` - 1, without marks, as an array of structs.

    ``text`` has the lines of the level, ``paragraphs`` the hashes of its different
    paragraphs in order, without regard to case and spacing. A paragraph ends at a
    blank line and where the level changes.
    """

    def split(lines: Column) -> Column:
        def level(line: Column) -> Column:
            marks = F.regexp_extract(line, MARKS, 0)
            return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))

        leveled = F.transform(lines, lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, MARKS, "").alias("line")))

        def at(rows: Column, k: int) -> Column:
            def own(r: Column) -> Column:
                return (r["level"] == k) & ~r["line"].rlike(ATTRIBUTION)

            whole = F.array_join(F.transform(F.filter(rows, own), lambda r: r["line"]), "\n")
            gaps = F.array_join(F.transform(rows, lambda r: F.when(own(r), r["line"]).otherwise("")), "\n")
            normal = F.transform(F.split(F.lower(gaps), r"\n\s*\n"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))
            hashes = F.transform(F.filter(normal, lambda x: x != ""), lambda x: F.xxhash64(x))
            return F.struct(
                F.trim(whole, F.lit(" \t\r\n")).alias("text"), F.array_distinct(hashes).alias("paragraphs")
            )

        return bind(leveled, lambda rows: F.array(*[at(rows, k) for k in range(levels)]))

    return bind(F.split(F.coalesce(text, F.lit("")), "\n", -1), split)


def _keys(own: Column, quoted: Column) -> Column:
    """The hashes by which a message with the paragraphs ``own`` that quotes ``quoted`` is looked up.

    They stand for each paragraph (these come first), each two neighbours, the whole text, and the whole text
    with all or one of the paragraphs quoted. So there are not many more of them than paragraphs.
    """
    # The order of paragraphs does not count in a whole text.
    whole = F.xxhash64(F.size(own), F.array_sort(own))
    neighbours = F.slice(F.transform(own, lambda x, i: F.xxhash64(x, F.get(own, i + 1))), F.lit(1), F.greatest(F.size(own) - 1, F.lit(0)))
    context = bind(
        whole, lambda w: F.concat(F.array(w, F.xxhash64(w, F.array_sort(quoted))), F.transform(quoted, lambda x: F.xxhash64(w, x)))
    )
    return F.array_distinct(F.concat(own, neighbours, context))


def _first(rows: DataFrame, n: int, key: str, *order: str) -> DataFrame:
    """The first ``n`` rows of each ``key``, with their ``place`` from 1."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("place", place).filter(F.col("place") <= n)


def _ranked(pairs: DataFrame, quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Add ``rank`` to pairs of ``quote`` and ``original``: the smaller it is, the better they fit.

    Its fields ``found`` and ``context`` are the numbers of shared paragraphs, below 0.
    """
    found = (-F.size(F.array_intersect("quoted", "own"))).alias("found")
    context = (-F.size(F.array_intersect("older", "own_quoted"))).alias("context")
    rank = F.struct(found, context, "rest", "reply_to", "original").alias("rank")
    return pairs.join(quotes, "quote").join(originals, "original").select(*pairs.columns, rank)


def _quoted_key(x: Column) -> Column:
    return F.xxhash64(F.lit("quoted"), x)


def _overlooked(near: DataFrame, quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """``quote`` and ``original`` of all messages that may fit a quote better than the best in ``near``.

    A message that the quote has not met shares only ``common`` paragraphs with it, and is
    no shorter than ``last``. To fit better than one that shares k of n paragraphs, it has
    to hold one of any n - k + 1 of them, so the rarest are enough. If it can only win by
    what it quotes itself, the rarest paragraphs of that do as well.
    """
    # Where the best could be the quoting message itself, the next one has to be right too.
    best = F.get("best", F.col("echo").cast("int"))
    rows = near.filter(F.size("common") > 0).join(quotes, "quote").withColumn("best", best)
    found, context, rest = -F.col("best.found"), -F.col("best.context"), F.col("best.rest")
    quoted, older, common = F.size("quoted"), F.size("older"), F.size("common")
    whole = (found == quoted) & (context == older) & (rest == quoted + older)
    by_context = (found == common) & (F.struct("best.rest", "best.reply_to", "best.original") <= F.col("last"))
    rows = rows.filter((common >= found) & ~whole & ~(by_context & (context == older)))

    ways = F.array(
        F.struct(F.lit(1).alias("way"), (common - found + 1).alias("n"), F.col("common").alias("keys")),
        F.when(by_context, F.struct(F.lit(2).alias("way"), (older - context).alias("n"), F.transform("older", _quoted_key).alias("keys"))),
    )
    ways = rows.select("quote", F.inline(F.filter(ways, lambda x: x.isNotNull())))
    ways = stored(ways.select("quote", "way", "n", F.explode("keys").alias("key")), "open_quotes")
    holders = originals.select("original", F.explode(F.concat("own", F.transform("own_quoted", _quoted_key))).alias("key"))
    holders = holders.join(ways.select("key").distinct(), "key", "left_semi")
    sized = ways.join(holders.groupBy("key").agg(F.count("*").alias("size")), "key", "left")
    rarest = F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "key"))), F.lit(1), F.col("n"))
    work = F.aggregate("rarest", F.lit(0).cast("long"), lambda total, x: total + x["size"])
    cheapest = sized.groupBy("quote", "way", "n").agg(rarest.alias("rarest")).groupBy("quote").agg(F.min_by("rarest", work).alias("rarest"))
    return cheapest.select("quote", F.explode("rarest.key").alias("key")).join(holders, "key").select("quote", "original").distinct()


def find_originals(parts: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` of the messages whose quotes are found.

    Equal quotes are looked up once, and equal messages count as one. Each quote first
    meets the three shortest messages of every key that it shares with them. That settles
    most quotes, also where thousands quote a phrase that thousands wrote. The others
    then meet every message that may fit better.
    """
    # Whoever quotes in full means the message that has no more than that.
    rest = (F.size("own") + F.size("own_quoted")).alias("rest")
    originals = parts.filter("message_id IS NOT NULL AND size(own) > 0").groupBy("original").agg(
        F.min("message_id").alias("reply_to"), F.first("own").alias("own"), F.first("quoted").alias("own_quoted")
    )
    originals = stored(originals.select("*", rest), "quote_originals")
    quotes = parts.filter(F.size("quoted") > 0).groupBy("quote").agg(
        F.first("quoted").alias("quoted"), F.first("older").alias("older"), F.max(F.arrays_overlap("own", "quoted")).alias("echo")
    )
    quotes = stored(quotes, "quotes")

    holders = originals.select("original", "reply_to", "rest", F.explode(_keys(F.col("own"), F.col("own_quoted"))).alias("key"))
    holders = _first(holders, 3, "key", "rest", "reply_to", "original").select("key", "original", "place")
    wanted = quotes.select("quote", F.size("quoted").alias("n"), F.posexplode(_keys(F.col("quoted"), F.col("older"))).alias("i", "key"))
    # A paragraph with a third holder may have more.
    common = F.collect_set(F.when((F.col("place") == 3) & (F.col("i") < F.col("n")), F.col("key"))).alias("common")
    pairs = wanted.join(holders, "key").groupBy("quote", "original").agg(common)
    near = _ranked(pairs, quotes, originals).groupBy("quote").agg(
        F.slice(F.array_sort(F.collect_list("rank")), 1, 2).alias("best"),
        F.flatten(F.collect_list("common")).alias("common"),
        F.max(F.when(F.size("common") > 0, F.struct("rank.rest", "rank.reply_to", "rank.original"))).alias("last"),
    )
    near = stored(near, "near_originals")

    others = _ranked(_overlooked(near, quotes, originals), quotes, originals).select("quote", "rank")
    others = _first(others, 2, "quote", "rank").groupBy("quote").agg(F.collect_list("rank").alias("others"))
    both = F.array_sort(F.array_union("best", F.coalesce("others", F.array())))
    best = near.join(others, "quote", "left").select("quote", F.get(both, F.lit(0)).alias("a"), F.get(both, F.lit(1)).alias("b"))
    # No message answers itself.
    other = F.when(F.col("a.original") != F.col("original"), F.col("a.reply_to")).otherwise(F.col("b.reply_to"))
    return parts.filter(F.size("quoted") > 0).join(best, "quote").select("message_id", other.alias("reply_to"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (``message_id``, ``text``) into conversations.

    Returns ``conversation_id`` (the id of the first message), ``depth`` (answers
    since then), ``message_id``, ``reply_to`` and ``text`` without quotes. A
    message answers the one that holds most of the paragraphs it quotes; if several
    do, what those quoted decides, then the shorter message, then the smallest id.
    Quotes below the second level are not read. A
    message starts a conversation if it quotes nothing, or nothing that is found.
    Messages that quote each other in a circle start one each. NULL texts count as
    empty. Rows with the same id are all kept and answer the same message; rows
    without one are kept with NULL for their place.
    """
    parts = messages.select("message_id", quote_levels(F.col("text")).alias("p")).select(
        "message_id",
        F.col("p")[0]["text"].alias("text"),
        F.col("p")[0]["paragraphs"].alias("own"),
        F.col("p")[1]["paragraphs"].alias("quoted"),
        F.col("p")[2]["paragraphs"].alias("older"),
    )
    # Arrays are hashed with their sizes, so that no hash moves from one to the next.
    original = F.xxhash64(F.size("own"), "own", "quoted").alias("original")
    quote = F.xxhash64(F.size("quoted"), "quoted", "older").alias("quote")
    parts = stored(parts.select("*", original, quote), "quote_parts")
    found = find_originals(parts).groupBy("message_id").agg(F.min("reply_to").alias("reply_to"))
    answers = parts.filter("message_id IS NOT NULL").select("message_id").distinct().join(found, "message_id", "left")
    answers = stored(answers, "quote_links")
    chains = follow_parents(answers, "message_id", "reply_to")
    place = chains.select(
        F.col("id").alias("message_id"),
        F.when(F.col("in_cycle"), F.col("id")).otherwise(F.col("ultimate")).alias("conversation_id"),
        F.when(F.col("in_cycle"), 0).otherwise(F.col("hops")).alias("depth"),
    )
    out = parts.select("message_id", "text").join(answers.join(place, "message_id"), "message_id", "left")
    return out.select("conversation_id", "depth", "message_id", "reply_to", "text")
