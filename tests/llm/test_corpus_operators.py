"""The corpus operators against brute-force versions, on small tables made up here, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from dealflow.llm import packing, quality, quotation, repeats, sharding, similar, tokens, top_k, url_filter, warc, word_table

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [a + b for a in "ka lo mi nu re so ta vi".split() for b in "ban der fol gir hum jas".split()]


def prose(seed: int, n: int) -> str:
    """Made-up sentences."""
    rng = np.random.default_rng(seed)
    words = [WORDS[i] for i in rng.integers(0, len(WORDS), n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 300)
    near = base.split(" ")
    near[150] = "changed"
    rows = [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), base.upper(), prose(2, 60_000)]
    rows += ["<|endoftext|> a  b \n\n c　d  e.f,g !! it's 12,5 été. 你好", "spam ### " * 80, "same " * 90]
    rows += [prose(k, 80 + k) for k in range(3, 40)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a further column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, length string")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def definition(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_json(None, name)


def test_sequences_are_gapless_and_hold_every_token(docs, nothing, texts):
    tokenizer = tokens.load(definition("word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, definition("word_bpe_49k.json"), 256)
    rows = packing.pack(pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert rows.groupby("doc_id")["length"].sum().to_dict() == want
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 256
    assert packing.pack(packing.token_pieces(nothing, definition("word_bpe_49k.json"))).count() == 0


def test_words_encoded_together_keep_their_ids():
    tokenizer = tokens.load(definition("word_bpe_49k.json"))
    words = ["Été", "straße", "it's", "12a", "x" * 500, "你好", "\u0130a", "h\u0331", "<|endoftext|>", "...", "\u00a0"]
    words += [WORDS[i % 48] + WORDS[i % 31] for i in range(500)]
    assert packing._encode_joined(tokenizer, words) == tokens.encode_words(tokenizer, words)
    assert packing._encode_joined(tokenizer, ["!!"]) == tokens.encode_words(tokenizer, ["!!"])


def test_two_pieces_replace_the_smallest_if_they_fit_better():
    plan = packing.plan_sequences({7: 1, 2: 1, 1: 1, 3: 0}, 10)
    assert sorted(zip(plan.length, plan.sequence)) == [(1, 0), (2, 0), (7, 0)]
    # 60 leaves 40, where 30 fits; 20 and 19 fill it better.
    plan = packing.plan_sequences({60: 1, 30: 1, 20: 1, 19: 1}, 100)
    assert {int(n) for n, s in zip(plan.length, plan.sequence) if s == 0} == {60, 20, 19}


def test_word_table_gives_the_ids_of_the_library(docs, nothing, texts):
    tokenizer = tokens.load(definition("byte_bpe_50k.json"))
    for r in word_table.encode_and_decode(docs, definition("byte_bpe_50k.json")).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == (texts[r.doc_id] or "")
    assert word_table.encode_and_decode(nothing, definition("byte_bpe_50k.json")).count() == 0


def test_words_of_any_script_keep_their_ids(spark, monkeypatch):
    """Random mixtures of letters, signs and white space of many scripts, made up here; some rows occur twice."""
    signs = list("aZ9é'st.,!#_ \n\t\r\u00a0\u0085\u180e\u200b\u2028\u3000ЖяѐҀ中国、。，！か゛カー한글กำหิन्दीשלום\u0301😀👍\ufeff٣½") + ["  ", "'ll", " \n"]
    rng = np.random.default_rng(5)
    texts = ["".join(signs[i] for i in rng.integers(0, len(signs), n)) for n in rng.integers(0, 60, 3000)]
    texts += ["Это обычное предложение, а вот и второе. " * 20, "这是一个句子，这是另一个。" * 40]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[8])]
    tokenizer = tokens.load(definition("byte_bpe_50k.json"))
    monkeypatch.setattr(word_table, "BLOCK_BYTES", 5_000)
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert df.select(word_table.words_of(df["text"]).alias("w")).selectExpr("max(size(w))").head()[0] > 100
    got = Counter((r.doc_id, r.ids, r.decoded) for r in word_table.encode_and_decode(df, definition("byte_bpe_50k.json")).collect())
    assert got == Counter((i, ids, t) for (i, t), ids in zip(rows, tokens.encode_words(tokenizer, [t for _, t in rows])))


def test_places_of_words_are_packed_tightly():
    """Most words of a text are frequent and have small numbers; the texts are made up."""
    flat = np.random.default_rng(3).zipf(1.3, 200_000).clip(max=400_000).astype("i4")
    places = pa.ListArray.from_arrays(pa.array([0, 5, 5, len(flat)], pa.int32()), pa.array(flat))
    packed = word_table._packed(pa.array([7, 8, 9]), places)
    ids, last, back = word_table._unpacked(pa.py_buffer(packed))
    assert ids.to_pylist() == [7, 8, 9] and last.tolist() == [5, 5, len(flat)] and (back == flat).all()
    assert len(packed) < 1.5 * len(flat)


def test_ids_of_a_block_travel_together(spark, monkeypatch):
    """Two blocks of made-up words; each gets a few rows, and every word its own ids."""
    monkeypatch.setattr(word_table, "RUN_WORDS", 700)
    words = [f"w{k * k}" for k in range(3_000)] + [""]
    rows = [(b, i, w) for b in (-5, 9) for i, w in enumerate(words[:: b % 3 + 1])]
    df = spark.createDataFrame(rows, "block bigint, place int, word string").repartition(4)
    got = word_table.encode_distinct(df, definition("byte_bpe_50k.json")).toArrow()
    assert got.num_rows < 100
    tokenizer = tokens.load(definition("byte_bpe_50k.json"))
    for b in (-5, 9):
        ids = word_table.ids_by_place(got.filter(pc.equal(got.column("block"), b)))
        assert ids.to_pylist() == tokens.encode_words(tokenizer, words[:: b % 3 + 1])


def test_similar_groups_match_all_pairs(docs, nothing, texts):
    def shingles(t):
        w = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert similar.similar_groups(nothing).count() == 0


def test_sieve_keeps_what_is_wanted_and_little_else(spark):
    docs = spark.range(-5_000, 5_000).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in similar.sieve(docs, docs.where("doc_id % 7 = 0")).collect()}
    wanted = {i for i in range(-5_000, 5_000) if i % 7 == 0}
    assert wanted <= kept and len(kept) < len(wanted) + 20
    assert similar.sieve(docs, docs.limit(0)).count() == 0


def test_a_long_set_does_not_widen_the_bitmaps_of_short_ones():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 1 << 60, 100, dtype=np.uint64)) for _ in range(3000)]
    sets[7] = np.unique(np.concatenate([sets[3][:90], sets[7][:10]]))
    long = np.unique(rng.integers(0, 1 << 60, 300_000, dtype=np.uint64))
    sets += [long, long[:-1000]]
    sizes = np.array([len(s) for s in sets])
    maps = similar._tree(sets, sizes, np.arange(len(sets)))[0]["maps"]
    assert maps.nbytes <= similar.MAP_BITS // 8
    assert sorted(similar.link_block(sets)) == [(7, 3), (3001, 3000)]


def test_tree_finds_chains_and_large_groups():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, 400, dtype=np.uint64)
    sets = []
    for k in range(300):  # each set shares most with its neighbours only, or is unrelated
        own = rng.integers(0, 1 << 60, 100, dtype=np.uint64) if k % 3 == 0 else base[k : k + 100]
        sets.append(np.unique(own))
    up = list(range(300))

    def root(i):
        return i if up[i] == i else root(up[i])

    for a, b in similar.link_block(sets):
        up[root(b)] = root(a)
    for a in range(300):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                assert root(a) == root(b)
    assert len({root(i) for i in range(300)}) == 101


def test_shards_are_level_and_keep_copies_together(spark):
    rows = [(i, 0, "big" if i < 400 else f"g{i % 50}" if i < 600 else None) for i in range(1003)]
    got = sharding.shard_rows(spark.createDataFrame(rows, "id bigint, member int, grp string"), 8).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] == sizes["count"] - 1).all()
    spread = got.groupby("grp")["shard"].nunique()
    assert spread["big"] <= 5 and (spread.drop("big") == 1).mean() > 0.9
    empty = spark.createDataFrame([], "id bigint, member int, grp string")
    assert sharding.shard_rows(empty, 8).count() == 0


def test_copies_meet_where_every_row_has_one(spark):
    rows = [(i, 0, f"g{k % 400}") for i, k in enumerate(np.random.default_rng(80).permutation(800).tolist())]
    got = sharding.shard_rows(spark.createDataFrame(rows, "id bigint, member int, grp string"), 8).toPandas()
    assert set(got.groupby("shard").size()) == {100}
    assert (got.groupby("grp")["shard"].nunique() == 1).mean() > 0.9


def test_shards_exchange_rows_in_rings_and_into_room():
    demand = {(0, 1): 5, (1, 0): 3, (1, 2): 4, (2, 0): 2, (3, 2): 9}
    flow = sharding.exchange(demand, {0: 0, 1: 0, 2: 1, 3: 0})
    assert flow == {(0, 1): 5, (1, 0): 3, (1, 2): 2, (2, 0): 2, (3, 2): 1} or flow == {(0, 1): 5, (1, 0): 3, (1, 2): 3, (2, 0): 2}


def test_repeated_passages_go_and_short_phrases_stay(spark, nothing):
    passage, phrase = prose(50, 63), "Kaban kader."
    rows = [(1, f"{prose(51, 40)}\n{passage} {phrase}"), (2, f"{prose(52, 31)} {passage} {prose(53, 30)}"), (3, None)]
    rows += [(4, f"{phrase} {prose(54, 45)}"), (5, ""), (6, passage)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, removed string")
    got, source = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}, dict(rows)
    assert [got[i].text for i in (1, 3, 4, 5)] == [source[i] for i in (1, 3, 4, 5)]
    assert passage not in got[2].text and got[2].text.startswith(source[2][:100]) and got[6].text == ""
    for i, r in got.items():
        kept = source[i]
        for a, b in reversed([(s.start, s.end) for s in r.removed]):
            kept = kept[:a] + kept[b:]
        assert kept == r.text
    assert repeats.remove_repeats(nothing).count() == 0


def test_passages_go_whole_wherever_they_were_pasted(spark):
    """Made-up texts: passages of 50 words or characters without capitals or full stops, in the middle of a line."""
    rng = np.random.default_rng(60)
    own = iter([" ".join(f"w{n}" for n in range(k, k + 33)) for k in range(0, 4000, 40)])
    rows, want = [], {}
    for k in range(12):
        passage = " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), 50 if k else repeats.RUN_WORDS))
        if k == 11:
            passage = "".join(chr(0x4E00 + i) for i in rng.integers(0, 5000, 50))
        for doc in (2 * k, 2 * k + 1):
            before, after = next(own), next(own)
            rows.append((doc, f"{before} {passage.upper() if doc % 4 == 3 else passage} {after}"))
            want[doc] = f"{before}  {after}" if doc % 2 else rows[-1][1]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()} == want


def test_quality_measures_and_votes(docs, nothing, texts):
    rows = docs.select("doc_id", quality.measures(docs.text).alias("m")).select("doc_id", "m.*").collect()
    for r in rows:
        t = texts[r.doc_id] or ""
        w = SPACE.findall(t)
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if SPACE.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(quality.SYMBOL, t)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[m] for m in quality.MEASURES) == want
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {5, 6, 7, 20} <= kept and not kept & {0, 1, 2, 3, 11, 12}
    assert quality.keep_good(nothing).count() == 0


def test_one_vote_for_bad_does_not_drop_clean_prose(spark, texts):
    """Made-up texts: prose with a mark at every eighth word, a very long one, and junk in capitals or with marks."""
    rng = np.random.default_rng(70)
    long = [WORDS[i] + WORDS[j] for i, j in rng.integers(0, len(WORDS), (30_000, 2))]
    words = prose(71, 400).split()
    rows = {
        100: " ".join(f"*{w}" if i % 8 == 0 else w for i, w in enumerate(words)),
        101: " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(long)),
        102: prose(72, 400).upper(),
        103: " ".join(f"{w}###" for w in words),
    }
    docs = spark.createDataFrame([*texts.items(), *rows.items()], "doc_id bigint, text string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {100, 101} <= kept and not kept & {102, 103}


def test_a_rule_that_contradicts_the_others_loses_accuracy(spark):
    import pyspark.sql.functions as F

    rules = [quality.Rule(n, "bad", F.col(n), 1, 0.9) for n in ("a", "b", "c")] + [quality.Rule("g", "good", F.col("g"), 1, 0.9)]
    rows = [(1, 1, 0, 0)] * 50 + [(0, 0, 1, 1)] * 50 + [(0, 0, 0, 1)] * 300
    a, b, c, _ = quality.fit_accuracies(spark.createDataFrame(rows, "a int, b int, c int, g int"), rules)
    assert a == b and a > 0.9 > c


def test_globs_match_like_regular_expressions():
    globs = ["*.com/**", "*.example.com/en/**", "a*c", "**x**", "*", "", "a" * 70 + "*b", "*" + "é/" + "**"]
    texts = [".com/", ".a.com/en/x", "abc", "a/c", "", "ac", "a" * 70 + "zzb", ".x.example.com/en/", "é/é", "/.com/"]
    want = []
    for g in globs:
        parts = [".*" if p == "**" else "[^/]*" if p == "*" else re.escape(p) for p in re.split(r"(\*\*|\*)", g)]
        want.append([bool(re.fullmatch("".join(parts), t, re.DOTALL)) for t in texts])
    assert url_filter.GlobAutomaton(globs).matches(texts).T.tolist() == want


def test_longest_site_rule_wins(spark):
    urls = ["http://WWW.example.com/en/1?x", "https://a.example.com/en/", "x.com/en/", None, "http://b.net/es/#", "ftp://casino.org/a"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [(r.host, r.rule, r.verdict) for r in url_filter.filter_urls(frame, url_filter.SITE_RULES, url_filter.ADVERT_GLOBS).collect()]
    assert got == [
        ("www.example.com", "www.example.com/en/", "allow"), ("a.example.com", "example.com/en/", "block"),
        ("", None, "allow"), ("", None, "allow"), ("b.net", "net/es/", "block"), ("casino.org", None, "block"),
    ]


def test_archives_read_back_and_are_the_same_each_time(spark, scratch):
    html = [None, "", "<p>a</p>", "<p>b</p>", "<p>a</p>", "é" * 70_000]
    pages = spark.createDataFrame([(i, f"http://x/{i} {i}" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    first = warc.write_archives(pages, f"{scratch}/a", file_bytes=600)
    again = warc.write_archives(pages.repartition(3), f"{scratch}/b", file_bytes=600)
    assert sorted(first.collect()) == sorted(again.collect()) and first.count() > 1
    got = {r.page_id: r for r in warc.read_archives(first, f"{scratch}/a").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {0: None, 1: 0, 2: None, 3: None, 4: 2, 5: None}
    assert all(r.payload_digest == warc.payload_digest((html[i] or "").encode()) for i, r in got.items())
    assert [got[i].payload_bytes for i in range(6)] == [len((h or "").encode()) for h in html]
    assert warc.write_archives(pages.limit(0), f"{scratch}/c").count() == 0


def test_bit_sliced_search_matches_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (3000, 12)).round(2)
    vectors[100:900] = vectors[5]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [float("nan")] * 12), (3002, [None] * 12), (3003, [0.5])]
    frame = top_k.quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    index = top_k.build_index(frame, 3001)
    got = top_k.search(index, frame.filter("vec_id % 100 = 0 OR vec_id = 3003"), 31, 10).collect()
    whole, want = np.floor(1024 * vectors).astype("i8"), set()
    for q in range(0, 3000, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in got} == want


def test_quotes_lead_to_their_originals(spark):
    """A made-up exchange: 1 is answered by 2, 2 by 3 and 4; 5 quotes an unknown text and 6 is empty."""
    rows = [
        (1, "Shall we meet?\nOn Monday?"),
        (2, "On Friday A wrote:\n> Shall  we meet?\n> On Monday?\nYes."),
        (3, "> > Shall we meet?\n> > On Monday?\n> YES.\nGood."),
        (4, ">> Shall we meet?\n>> On Monday?\n> Yes.\n\nNo."),
        (5, "> What?\nNothing."),
        (6, None),
    ]
    got = quotation.link_quotes(spark.createDataFrame(rows, "message_id bigint, text string"))
    got = {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text) for r in got.collect()}
    assert got == {
        1: (1, 0, None, "Shall we meet?\nOn Monday?"), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Good."), 4: (1, 2, 2, "No."),
        5: (5, 0, None, "Nothing."), 6: (6, 0, None, ""),
    }


def test_partial_and_interleaved_quotes_are_found(spark):
    """A made-up exchange: answers quote one paragraph, answer in between, or leave out the older quote."""
    rows = [
        (1, "Shall we meet?\n\nOn Monday?\n\nThanks."),
        (2, "Is it done?\n\nThanks."),
        (3, "> On Monday?\nRather not."),
        (4, "> Shall we meet?\nYes.\n> On Monday?\n\nNo.\n> Thanks."),
        (5, "> Yes.\n>\n> No.\nWhen?"),
        (6, "> Is it done?\n> \n> Thanks.\nThanks."),
        (7, "> Thanks.\n> And something that nobody wrote.\n\n> Is it done?\nNo."),
        (8, ">> Is it done?\n> Thanks.\nYes."),
    ]
    got = quotation.link_quotes(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {1: None, 2: None, 3: 1, 4: 1, 5: 4, 6: 2, 7: 2, 8: 6}
    assert {r.message_id: r.conversation_id for r in got} == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2, 8: 2}


def test_common_phrases_do_not_pair_every_quote_with_every_message(spark):
    """Made-up mail: 400 messages begin and end alike, and each is answered by phrase, by both phrases, and in full."""
    n = 400
    rows = [(i, f"Hello all.\n\nIt is about {i}.\n\nThanks.") for i in range(n)]
    rows += [(n + i, f"> Thanks.\nWelcome {i}.") for i in range(n)]
    rows += [(2 * n + i, f"> It is about {i}.\n> \n> Thanks.\nSure.") for i in range(n)]
    rows += [(3 * n + i, f">> Thanks.\n> Welcome {i}.\nBye.") for i in range(n)]
    parts = quotation.link_quotes(spark.createDataFrame(rows, "message_id bigint, text string"))
    want = {i: None for i in range(n)} | {n + i: 0 for i in range(n)}
    want |= {2 * n + i: i for i in range(n)} | {3 * n + i: n + i for i in range(n)}
    assert {r.message_id: r.reply_to for r in parts.collect()} == want


def test_quotes_of_common_paragraphs_lead_to_the_best_message(spark):
    """Made-up mail of nine phrases: every answer equals that of a comparison with all messages."""
    draw = random.Random(5)
    phrases = [f"Phrase {x}." for x in "abcdefghi"]

    def some(least: int, most: int) -> tuple[str, ...]:
        return tuple(draw.sample(phrases, draw.randint(least, most)))

    mails = {i: (some(1, 5), some(0, 4), some(0, 2)) for i in range(600)}
    # Each paragraph of the last quote is held by shorter messages too, but only one message has all three.
    mails |= {600 + i: ((p, f"Note {i}."), (), ()) for i, p in enumerate(["x", "y", "z"] * 4)}
    mails |= {700: (("x", "one", "y", "two", "z", "three"), (), ()), 701: (("Yes.",), ("x", "y", "z"), ())}

    def text(own, quoted, older):
        return "\n\n".join([f">> {x}" for x in older] + [f"> {x}" for x in quoted] + list(own))

    equal = {}
    for i, (own, quoted, _) in mails.items():
        equal.setdefault((own, quoted), i)

    def answered(own, quoted, older):
        ranks = [
            (-len({*quoted} & {*o}), -len({*older} & {*q}), len(o) + len(q), i)
            for (o, q), i in equal.items() if (o, q) != (own, quoted) and {*quoted} & {*o}
        ]
        return min(ranks)[3] if ranks else None

    parts = spark.createDataFrame([(i, text(*m)) for i, m in mails.items()], "message_id bigint, text string")
    got = {r.message_id: r.reply_to for r in quotation.link_quotes(parts).collect()}
    assert got[701] == 700
    assert got == {i: answered(*m) for i, m in mails.items()}


def test_odd_messages_have_a_defined_place(spark, nothing):
    """Made up: repeated ids, none at all, a quote of oneself, two messages in a circle and a text of 30,000 paragraphs."""
    long = "\n\n".join(f"Point {i}" for i in range(30_000))
    rows = [(1, long), (2, "\n".join(f"> {x}" for x in long.split("\n"))), (2, "> Point 7\nRight."), (None, "> Point 7"), (None, None)]
    rows += [(3, "Alone.\n> Alone."), (4, "A\n> B"), (5, "B\n> A")]
    got = quotation.link_quotes(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert Counter((r.message_id, r.conversation_id, r.depth, r.reply_to) for r in got) == Counter(
        [(1, 1, 0, None), (2, 1, 1, 1), (2, 1, 1, 1), (None,) * 4, (None,) * 4, (3, 3, 0, None), (4, 4, 0, 5), (5, 5, 0, 4)]
    )
    assert quotation.link_quotes(nothing.withColumnRenamed("doc_id", "message_id")).count() == 0
